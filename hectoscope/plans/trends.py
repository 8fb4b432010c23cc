"""Monthly sales trends by category and product family."""

from __future__ import annotations

import logging
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.frames import literal_frame
from hectoscope.functions.numeric import is_finite, null_safe_sum, pearson
from hectoscope.functions.periods import first_day, is_valid_month, month_number
from hectoscope.operators.panel import Panel
from hectoscope.operators.series import decompose, with_prior_year_value
from hectoscope.operators.sketches import approx_rolling_distinct
from hectoscope.plans.datasets import BEER, NON_ALCOHOLIC, read_sales
from hectoscope.sources.commits import new_result
from hectoscope.sources.scratch import materialize, write_parquet
from hectoscope.sources.staging import INDICATORS, Source, read_table

logger = logging.getLogger(__name__)

FAMILY_SERIES = Panel(("id_categoria", "tipo_mix"), "id_periodo")

# Maps each trend series to its row filter and the metric column to plot.
TRENDS = {
    "volume_1": (f"id_categoria = {BEER}", "venta_hecto_litros"),
    "volume_3": (f"id_categoria = {NON_ALCOHOLIC}", "venta_hecto_litros"),
    "rows_3": (f"id_categoria = {NON_ALCOHOLIC}", "cantidad_ventas"),
    "volume_tea": (
        f"id_categoria = {NON_ALCOHOLIC} AND tipo_mix = 'TEA'",
        "venta_hecto_litros",
    ),
}


def period_to_date(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Convert sales period codes to dates and flag codes that are not valid months.

    With ``strict``, an invalid code fails the job instead.
    """
    period_counts_df = read_sales(spark, source).groupBy("id_periodo").count()
    return period_counts_df.withColumn(
        "periodo", first_day("id_periodo", strict)
    ).selectExpr(
        "id_periodo",
        "periodo",
        """CASE WHEN id_periodo IS NULL THEN 'missing' WHEN periodo IS NULL THEN 'invalid'
           ELSE 'valid' END AS status""",
        "count AS n_rows",
    )


def invalid_periods(spark: SparkSession, source: Source) -> DataFrame:
    """List the sales period codes that are not valid months, with their row counts."""
    return (
        period_to_date(spark, source)
        .filter("status = 'invalid'")
        .select("id_periodo", "n_rows")
    )


def period_mix_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows and sum volume per period code, category and family, including null keys."""
    return _period_mix_totals(spark, source).orderBy(F.asc_nulls_last("periodo"))


def trend_series(
    spark: SparkSession, source: Source, report: str | None = None
) -> DataFrame:
    """Build the monthly series in :data:`TRENDS` for each family, ready for plotting.

    Invalid period codes cannot be plotted. They are all written with their row counts to a table
    in the ``report`` output folder, and a warning logs their count and location.
    """
    totals_df = materialize(_period_mix_totals(spark, source))
    invalid_codes = totals_df.filter(~is_valid_month("periodo")).groupBy(
        F.col("periodo").alias("id_periodo")
    )
    with new_result(spark, report, "invalid_periods") as folder:
        invalid_codes = write_parquet(
            invalid_codes.agg(F.sum("cantidad_ventas").alias("n_rows")), folder
        )
    n_codes, min_code, max_code = invalid_codes.selectExpr(
        "count(*)", "min(id_periodo)", "max(id_periodo)"
    ).first()
    if n_codes:
        message = "the trends leave out %d codes from %d to %d that are no month, listed in %s"
        logger.warning(message, n_codes, min_code, max_code, folder)

    stack_args = ", ".join(
        f"'{name}', if({predicate}, double({metric}), null)"
        for name, (predicate, metric) in TRENDS.items()
    )
    return (
        totals_df.filter(is_valid_month("periodo"))
        .selectExpr("*", f"stack({len(TRENDS)}, {stack_args}) AS (series, value)")
        .filter("tipo_mix IS NOT NULL AND value IS NOT NULL")
        .select("series", first_day("periodo").alias("periodo"), "tipo_mix", "value")
    )


def mix_share_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each family's monthly share of category volume and its year-over-year growth."""
    monthly_df = _family_monthly_totals(spark, source)
    join_keys = ["id_categoria", "id_periodo"]
    # Safe to broadcast: two categories times at most 2,400 calendar months.
    category_totals_df = F.broadcast(
        monthly_df.groupBy(*join_keys).agg(F.sum("volumen").alias("market"))
    )
    yoy_df = with_prior_year_value(
        monthly_df, FAMILY_SERIES, "volumen", "volumen_prev_year"
    )
    return yoy_df.join(category_totals_df, join_keys).selectExpr(
        *monthly_df.columns,
        "if(market > 0, volumen / market, null) AS share",
        "volumen_prev_year",
        """if(volumen_prev_year > 0, (volumen - volumen_prev_year) / volumen_prev_year, null)
           AS growth""",
    )


def seasonal_decomposition(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each family's monthly volume into trend and seasonal components."""
    return decompose(_family_monthly_totals(spark, source), FAMILY_SERIES, "volumen")


def macro_lag_correlations(
    spark: SparkSession, source: Source, max_lag: int = 6
) -> DataFrame:
    """Correlate each category's monthly volume with lagged values of each economic indicator.

    Duplicate indicator months are resolved by taking the minimum value.
    """
    month = month_number("id_periodo").alias("month")
    sales_df = read_sales(spark, source, BEER, NON_ALCOHOLIC).filter(
        is_valid_month("id_periodo")
    )
    totals_df = sales_df.groupBy("id_categoria", month).agg(
        null_safe_sum("liq_um").alias("volumen")
    )

    macro_df = read_table(spark, source, INDICATORS).filter(
        is_valid_month("id_periodo")
    )
    indicator_cols = macro_df.columns[1:]
    lagged_df = (
        macro_df.unpivot("id_periodo", indicator_cols, "indicator", "value")
        .filter(is_finite("value"))
        .groupBy("indicator", month)
        .agg(F.min("value").alias("value"))
        .selectExpr("*", f"explode(sequence(0, {max_lag:d})) AS lag_months")
        .withColumn("month", F.expr("month + lag_months"))
    )
    key_schema = {"id_categoria": "int", "indicator": "string", "lag_months": "int"}
    all_keys = product((BEER, NON_ALCOHOLIC), indicator_cols, range(max_lag + 1))
    pairs_df = totals_df.join(lagged_df, "month").unionByName(
        literal_frame(spark, all_keys, **key_schema), allowMissingColumns=True
    )
    return pairs_df.groupBy(*key_schema).agg(
        F.count("value").alias("n"), pearson("volumen", "value").alias("pearson")
    )


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each family's monthly and rolling 12-month distinct customers, to within 5%."""
    purchases_df = read_sales(spark, source).filter(
        is_valid_month("id_periodo") & is_finite("liq_um")
    )
    purchases_df = purchases_df.filter(
        "liq_um > 0 AND id_cliente IS NOT NULL AND tipo_mix IS NOT NULL"
    )
    counts_df = approx_rolling_distinct(
        purchases_df, ["tipo_mix"], "id_periodo", "id_cliente", 12
    )
    return counts_df.withColumnsRenamed(
        {
            "n_rows": "n_purchases",
            "in_month": "customers_month",
            "in_window": "customers_12m",
        }
    )


def _period_mix_totals(spark: SparkSession, source: Source) -> DataFrame:
    sales_df = read_sales(spark, source).withColumnRenamed("id_periodo", "periodo")
    return sales_df.groupBy("periodo", "id_categoria", "tipo_mix").agg(
        F.count("*").alias("cantidad_ventas"),
        F.expr("sum(nanvl(liq_um, null)) AS venta_hecto_litros"),
    )


def _family_monthly_totals(spark: SparkSession, source: Source) -> DataFrame:
    sales_df = read_sales(spark, source, BEER, NON_ALCOHOLIC).filter(
        is_valid_month("id_periodo")
    )
    return FAMILY_SERIES.totals(sales_df, "liq_um", "volumen")
