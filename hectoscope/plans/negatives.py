"""Reports on sales with a negative volume, which are invalid but still included in all net totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.numeric import percent
from hectoscope.plans.datasets import read_sales
from hectoscope.sources.staging import Source


def negative_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return all sales with a negative volume, for inspection."""
    return read_sales(spark, source).filter("liq_um < 0")


def negative_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise negative sales in one row: count, percentage of all rows and total volume."""
    totals = read_sales(spark, source).selectExpr(
        "count(*) AS n_rows",
        "count_if(liq_um < 0) AS n_negative",
        "coalesce(sum(if(liq_um < 0, liq_um, 0D)), 0D) AS sum_negative",
    )
    pct_negative = percent("n_negative", "n_rows").alias("pct_negative")
    return totals.select("n_negative", pct_negative, "sum_negative")


def negative_by_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise negative volumes by product family.

    Min and max are by absolute value, so ``max_liq_um`` is the most negative volume.
    """
    by_family = (
        negative_rows(spark, source).filter("tipo_mix IS NOT NULL").groupBy("tipo_mix")
    )
    return by_family.agg(
        F.sum("liq_um").alias("suma_liq_um"),
        F.min("liq_um").alias("max_liq_um"),
        F.max("liq_um").alias("min_liq_um"),
        F.count("*").alias("n_registros"),
    )
