"""Exploratory analysis of the growth target, for selecting features, lags and differencing."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.frames import literal_frame
from hectoscope.operators.correlation import correlations
from hectoscope.operators.joins import null_safe_join
from hectoscope.operators.panel import Panel
from hectoscope.operators.series import autocorrelations
from hectoscope.operators.summary import frequency_table, summarize
from hectoscope.plans.enrichment import customer_attributes
from hectoscope.plans.features import (
    CUSTOMER_PANEL,
    MONTHLY_LAGS,
    PANEL_KEY,
    SEMESTER_LAGS,
    TARGET,
    beer_panel,
)
from hectoscope.sources.scratch import materialize
from hectoscope.sources.staging import Source

# Backward-looking features only, excluding those that are aliases of another feature.
SCREENED_FEATURES = (
    "volumen",
    "volumen_sem",
    "volumen_sem_ar1",
    "volumen_sem_ar2",
    "volumen_dif1",
    *MONTHLY_LAGS,
    *SEMESTER_LAGS,
    "compra",
    "F_12m",
)
DIFFERENCED_SERIES = ("volumen", "volumen_dif1", "volumen_dif1_dif12")


def feature_target_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each backward-looking feature's Pearson and Spearman correlation with the target."""
    labelled_df = beer_panel(spark, source).filter(f"{TARGET} IS NOT NULL")
    corr_df = correlations(
        labelled_df, [(feature, TARGET) for feature in SCREENED_FEATURES]
    )
    return corr_df.selectExpr("col_a AS feature", "n", "pearson", "spearman")


def growth_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the growth target across customer segments and sales channels."""
    group_cols = ["segmento", "canal"]
    # A customer with any non-null target has one on its first row, so counting first rows gives
    # the distinct customer count.
    is_first = CUSTOMER_PANEL.shift("id_periodo", 1).isNull()
    target_counts_df = materialize(
        beer_panel(spark, source)
        .select("id_cliente", F.col(TARGET).alias("value"), is_first.alias("is_first"))
        .filter("value IS NOT NULL")
        .join(customer_attributes(spark, source, *group_cols), "id_cliente", "left")
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("n"), F.count_if("is_first").alias("n_first"))
    )
    totals_df = target_counts_df.groupBy(*group_cols).agg(
        F.sum("n_first").alias("n_customers"),
        F.sum("n").alias("n_rows"),
        F.expr("sum(if(value > 0, n, 0)) / sum(n) AS share_growing"),
    )
    return null_safe_join(
        summarize(target_counts_df, group_cols), totals_df, group_cols, "inner"
    ).selectExpr(
        *group_cols,
        "n_customers",
        "n_rows",
        "mean AS mean_target",
        "median AS median_target",
        "share_growing",
    )


def volume_autocorrelation(
    spark: SparkSession, source: Source, max_lag: int = 18, min_values: int = 24
) -> DataFrame:
    """Compute the autocorrelation of customers' raw and differenced volume series.

    Returns the mean and median over customers with a non-constant series of at least
    ``min_values`` values.
    """
    series_df = beer_panel(spark, source).unpivot(
        PANEL_KEY, DIFFERENCED_SERIES, "series", "value"
    )
    panel = Panel(("id_cliente", "series"), "id_periodo")
    customer_acf_df = autocorrelations(series_df, panel, "value", max_lag, min_values)
    key_schema = {"series": "string", "lag": "int"}
    summary_df = summarize(
        frequency_table(customer_acf_df, list(key_schema), "acf"), list(key_schema)
    )
    all_lags_df = literal_frame(
        spark, product(DIFFERENCED_SERIES, range(1, max_lag + 1)), **key_schema
    )
    return all_lags_df.join(summary_df, list(key_schema), "left").selectExpr(
        *key_schema,
        "coalesce(count, 0) AS n_customers",
        "mean AS mean_acf",
        "median AS median_acf",
    )
