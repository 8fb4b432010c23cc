"""Individual groups of beer features, per customer and period.

Spark prunes unused window expressions, so each group is cheaper to compute than the full table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hectoscope.plans.features import (
    MONTHLY_LAGS,
    PANEL_KEY,
    SEMESTER_LAGS,
    TARGET,
    beer_panel,
)
from hectoscope.sources.staging import Source


def rolling_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rolling sum of each customer's volume over the trailing semester."""
    return beer_panel(spark, source).select(*PANEL_KEY, "volumen", "volumen_sem")


def semester_lags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the volumes of the previous two semesters."""
    return beer_panel(spark, source).select(
        *PANEL_KEY, "volumen_sem_ar1", "volumen_sem_ar2"
    )


def semester_lead(spark: SparkSession, source: Source) -> DataFrame:
    """Return the volume of the next semester."""
    return beer_panel(spark, source).select(*PANEL_KEY, "volumen_sem_fut")


def first_difference(spark: SparkSession, source: Source) -> DataFrame:
    """Return the change in volume since the customer's previous row."""
    return beer_panel(spark, source).select(*PANEL_KEY, "volumen_dif1")


def seasonal_difference(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first difference of volume minus its value 12 rows earlier."""
    return beer_panel(spark, source).select(*PANEL_KEY, "volumen_dif1_dif12")


def semester_difference(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current semester's volume minus the previous semester's."""
    return beer_panel(spark, source).select(*PANEL_KEY, "volumen_sem_dif6")


def monthly_lag_bank(spark: SparkSession, source: Source) -> DataFrame:
    """Return the seasonal difference lagged by 0 to 3 rows."""
    return beer_panel(spark, source).select(*PANEL_KEY, *MONTHLY_LAGS)


def semester_lag_bank(spark: SparkSession, source: Source) -> DataFrame:
    """Return the semester difference lagged by 0 to 3 semesters."""
    return beer_panel(spark, source).select(*PANEL_KEY, *SEMESTER_LAGS)


def growth_target(spark: SparkSession, source: Source) -> DataFrame:
    """Return the prediction target: the next semester's volume minus the current semester's."""
    return beer_panel(spark, source).select(*PANEL_KEY, TARGET)


def purchase_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the periods in which a customer's net volume is positive."""
    return beer_panel(spark, source).select(*PANEL_KEY, "volumen", "compra")


def purchase_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Count the purchases in a trailing 12-row window."""
    return beer_panel(spark, source).select(*PANEL_KEY, "F_12m")


def remaining_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Count the purchases from the latest one as of each row to the end of the customer's history."""
    return beer_panel(spark, source).select(*PANEL_KEY, "R")
