"""Time-series diagnostics computed across all series in a panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import quoted
from hectoscope.functions.numeric import is_finite
from hectoscope.functions.periods import month_number
from hectoscope.operators.panel import Panel
from hectoscope.operators.ranking import running_totals
from hectoscope.sources.scratch import materialize

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def autocorrelations(
    df: DataFrame, panel: Panel, col_name: str, max_lag: int, min_periods: int
) -> DataFrame:
    """Compute each series' autocorrelation ``acf`` at every ``lag`` from 1 to ``max_lag`` rows.

    Nulls are skipped. Series that are constant or shorter than ``min_periods`` are excluded.
    """
    value = quoted(col_name)
    lags = range(1, max_lag + 1)
    deviation = F.col(value) - panel.over(f"avg({value})", _UNBOUNDED_FRAME)
    centred_df = df.filter(f"{value} IS NOT NULL").withColumn("_d", deviation)
    lagged_df = centred_df.withColumns(
        {f"_d{lag}": panel.shift("_d", lag) for lag in lags}
    )
    sums_df = lagged_df.groupBy(*map(quoted, panel.entity)).agg(
        F.expr(f"count(*) >= {min_periods} AND min({value}) < max({value}) AS _counts"),
        F.expr("sum(_d * _d) AS _squares"),
        F.expr(
            f"array({', '.join(f'sum(_d * _d{lag})' for lag in lags)}) AS _products"
        ),
    )
    by_lag_df = sums_df.filter("_counts").selectExpr(
        "*", "posexplode(_products) AS (_i, _product)"
    )
    return by_lag_df.selectExpr(
        *map(quoted, panel.entity),
        "_i + 1 AS lag",
        "try_divide(nvl(_product, 0), _squares) AS acf",
    )


def with_prior_year_value(
    df: DataFrame, panel: Panel, col_name: str, alias: str
) -> DataFrame:
    """Add the value from twelve calendar months earlier, or null if that month is missing."""
    by_month = Panel(panel.entity, "_month")
    prior_value = by_month.over(
        f"max({quoted(col_name)})", "RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"
    )
    indexed_df = df.withColumn("_month", month_number(panel.period))
    return indexed_df.withColumn(alias, prior_value).drop("_month")


def decompose(df: DataFrame, panel: Panel, col_name: str) -> DataFrame:
    """Add ``trend``, ``seasonal_index`` and ``adjusted`` by classical multiplicative decomposition.

    The trend is a centred 12-month moving average and requires a complete 13-month window. The
    seasonal index is the mean value-to-trend ratio per month of year, where the trend is positive.
    """
    value = quoted(col_name)
    by_month = Panel(panel.entity, "_month")
    inner_sum = by_month.over(
        f"sum({value})", "ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING"
    )
    endpoint_sum = by_month.shift(col_name, 6) + by_month.shift(col_name, -6)
    has_full_window = by_month.shift("_month", -6) - by_month.shift("_month", 6) == 12
    indexed_df = df.withColumn("_month", month_number(panel.period))
    trend_df = indexed_df.withColumn(
        "trend", F.when(has_full_window, (inner_sum + endpoint_sum / 2) / 12)
    )
    season_window = f"PARTITION BY {', '.join(map(quoted, panel.entity))}, _month % 12"
    seasonal_df = trend_df.selectExpr(
        "*",
        f"avg(if(trend > 0, {value} / trend, null)) OVER ({season_window}) AS seasonal_index",
    )
    return seasonal_df.selectExpr(
        "* EXCEPT (_month)",
        f"if(seasonal_index > 0, {value} / seasonal_index, null) AS adjusted",
    )


def drift(df: DataFrame, by: Sequence[str], step_col: str, col_name: str) -> DataFrame:
    """Measure distribution drift in each group's finite values between consecutive integer steps.

    Returns ``n``, ``n_prev``, the exact Kolmogorov-Smirnov ``ks_distance`` and ``mean_change``
    wherever both a step and the previous step have values.
    """
    keys = [*map(quoted, by), quoted(step_col)]
    counts_df = (
        df.filter(is_finite(col_name))
        .groupBy(*keys, F.col(quoted(col_name)).alias("value"))
        .count()
    )
    # Emit each count twice: as the current sample for its step and as the baseline for the next.
    stack_expr = (
        f"stack(2, {quoted(step_col)}, count, 0L, {quoted(step_col)} + 1, 0L, count)"
    )
    paired_df = (
        counts_df.selectExpr(
            *map(quoted, by),
            "value",
            f"{stack_expr} AS ({quoted(step_col)}, now, prev)",
        )
        .groupBy(*keys, "value")
        .agg(F.sum("now").alias("now"), F.sum("prev").alias("prev"))
    )
    cumsum_df = running_totals(
        materialize(paired_df), [*by, step_col], ["value"], ["now", "prev"]
    )
    cdf_diff = "(now_before + now) / now_total - (prev_before + prev) / prev_total"
    return (
        cumsum_df.filter("now_total > 0 AND prev_total > 0")
        .groupBy(*keys)
        .agg(
            F.sum("now").alias("n"),
            F.sum("prev").alias("n_prev"),
            F.expr(f"max(abs({cdf_diff})) AS ks_distance"),
            F.expr(
                "sum(value * now) / sum(now) - sum(value * prev) / sum(prev) AS mean_change"
            ),
        )
    )
