"""Exact moments and quantiles, computed from frequency tables.

A frequency table has the grouping columns, a ``value`` and its row count ``n``. Building one
pre-aggregates equal values before the shuffle, and later passes read it instead of the raw rows.
Spark's exact ``percentile`` and ``mode`` are avoided because they buffer a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import quoted
from hectoscope.functions.numeric import finite, is_finite
from hectoscope.operators.joins import join_summary, lookup_join, null_safe_join
from hectoscope.operators.ranking import running_totals, window_totals
from hectoscope.sizing import fits_task
from hectoscope.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Maps each statistic to (aggregate function, input expression). The function also merges partial
# results. Each row represents w finite values x, with deviation d from the group mean.
_AGGREGATE_SPECS = {
    "count": ("sum", "w"),
    "n_missing": ("sum", "if(value IS NULL OR isnan(value), n, 0)"),
    "n_infinite": ("sum", "if(abs(value) = double('inf'), n, 0)"),
    "n_zeros": ("sum", "if(x = 0, n, 0)"),
    "n_negative": ("sum", "if(x < 0, n, 0)"),
    "min": ("min", "x"),
    "max": ("max", "x"),
    "total": ("sum", "mass"),
    "s2": ("sum", "w * d * d"),
    "s3": ("sum", "w * d * d * d"),
    "s4": ("sum", "w * d * d * d * d"),
}
_DEVIATION_EXPR = "x - try_divide(mass_total, w_total) AS d"

# Sample statistics of k values, with the standard bias corrections.
_STATISTIC_EXPRS = (
    "if(min = max, min, try_divide(total, k)) AS mean",
    "CASE WHEN k < 2 THEN null WHEN min = max THEN 0D ELSE s2 / (k - 1) END AS variance",
    "sqrt(variance) AS std",
    """CASE WHEN k < 3 THEN null WHEN min = max THEN 0D
       ELSE try_divide(s3 / k, pow(s2 / k, 1.5)) * sqrt(k * (k - 1)) / (k - 2) END AS skew""",
    """CASE WHEN k < 4 THEN null WHEN min = max THEN 0D
       ELSE ((k + 1) * (try_divide(k * s4, s2 * s2) - 3) + 6) * (k - 1) / ((k - 2) * (k - 3))
       END AS kurtosis""",
)

# Bucket ID, non-decreasing in x. The linear term (4,096 steps over the group's range) separates
# close values such as IDs. The log term (a step per 0.3% of x) splits the bulk of long-tailed data.
_BUCKET_EXPR = """nvl(floor(try_divide(x / 2 - low / 2, high / 2 - low / 2) * 4096), 0)
             + if(x = 0, 0, signum(x) * floor(256 * (1075 + log2(abs(x))))) AS bucket"""


def frequency_table(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Build and materialize a per-group frequency table of a column's finite values."""
    value = F.expr(f"double({quoted(column)}) AS value")
    grouped = df.filter(is_finite(column)).groupBy(*map(quoted, by), value)
    return materialize(grouped.agg(F.count("*").alias("n")))


def quantile(position: str, value: str, offset: str, weight: str) -> Column:
    """Build an aggregate that linearly interpolates the sorted values at a fractional ``position``.

    Positions are zero-based. Each row represents ``weight`` equal values starting at ``offset``.
    """
    lower, upper = (
        f"max(if({offset} <= {rank} AND {rank} < {offset} + {weight}, {value}, null))"
        for rank in (f"floor({position})", f"ceil({position})")
    )
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


def summarize(
    freq_df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute per-group summary statistics of the finite values in a materialized frequency table.

    The columns are ``count``, ``n_missing``, ``n_infinite``, ``n_zeros``, ``n_negative``, ``min``,
    ``max``, ``total``, ``mean``, ``variance``, ``std``, ``skew``, ``kurtosis`` (excess kurtosis),
    and one for each of ``quantiles``. A statistic is null if the group has too few values for it.
    Central moments are used to avoid precision loss on large values such as IDs.
    """
    rows = freq_df.select(*map(quoted, by), "value", "n", finite("value").alias("x"))
    rows = rows.selectExpr("*", "if(x IS NULL, 0L, n) AS w", "x * n AS mass")
    aggregated = (
        _summarize_by_sorting if fits_task(freq_df) else _summarize_by_bucketing
    )(rows, by, quantiles)
    stats = aggregated.selectExpr("*", "double(count) AS k").selectExpr(
        "*", *_STATISTIC_EXPRS
    )
    return stats.drop("k", "s2", "s3", "s4")


def shape_moments(df: DataFrame) -> DataFrame:
    """Compute ``count``, ``skew`` and ``kurtosis`` per numeric ``col``, as in :func:`summarize`.

    Uses running moments in a single pass, so only the partial aggregates are shuffled.
    """
    structs = []
    for name in df.columns:
        x = finite(name)
        count, variance = F.count(x), F.var_pop(x)
        fields = {"col": F.lit(name), "count": count, "min": F.min(x), "max": F.max(x)}
        fields |= {"total": F.sum(x), "k": count.cast("double"), "s2": count * variance}
        fields["s3"] = count * F.skewness(x) * variance**1.5
        fields["s4"] = count * (F.kurtosis(x) + 3) * variance**2
        structs.append(
            F.struct(*(value.alias(field) for field, value in fields.items()))
        )
    stats = df.select(F.inline(F.array(*structs))).selectExpr(
        "col", "count", *_STATISTIC_EXPRS
    )
    return stats.select("col", "count", "skew", "kurtosis")


def modes(freq_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's most frequent value as ``mode``, breaking ties by smallest value."""
    return freq_df.groupBy(*map(quoted, by)).agg(
        F.expr("min(struct(-n, value)).value AS mode")
    )


def median_absolute_deviations(
    freq_df: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each group's unscaled median absolute deviation as ``mad``."""
    keys = list(map(quoted, by))
    with_median = join_summary(freq_df, summary.select(*keys, "median"), by)
    deviations = materialize(
        with_median.selectExpr(*keys, "abs(value - median) AS value", "n")
    )
    return summarize(deviations, by, {"mad": 0.5}).select(*keys, "mad")


def _build_aggregates() -> list[Column]:
    return [
        F.expr(f"{function}({expr}) AS {name}")
        for name, (function, expr) in _AGGREGATE_SPECS.items()
    ]


def _summarize_by_sorting(
    rows: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Summarize a small table by sorting and aggregating each group in the same stage."""
    ranked = window_totals(rows, by, ["x"], ["w"], totals=["mass"]).selectExpr(
        "*", _DEVIATION_EXPR
    )
    quantile_exprs = (
        quantile(f"{p!r}D * (w_total - 1)", "x", "w_before", "w").alias(name)
        for name, p in quantiles.items()
    )
    return ranked.groupBy(*map(quoted, by)).agg(*_build_aggregates(), *quantile_exprs)


def _summarize_by_bucketing(
    rows: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Summarize a large table by bucketing values and sorting only buckets containing a quantile."""
    keys = list(map(quoted, by))
    bucket_keys = [*by, "bucket"]
    group_stats = rows.groupBy(*keys).agg(
        F.min("x").alias("low"),
        F.max("x").alias("high"),
        F.sum("w").alias("w_total"),
        F.sum("mass").alias("mass_total"),
    )
    bucketed = lookup_join(rows, materialize(group_stats), by, "inner")
    bucketed = bucketed.selectExpr("*", _DEVIATION_EXPR, _BUCKET_EXPR)
    buckets = materialize(bucketed.groupBy(*keys, "bucket").agg(*_build_aggregates()))

    positions = {name: f"{p!r}D * (count_total - 1)" for name, p in quantiles.items()}
    contains_quantile = " OR ".join(
        f"count_before <= ceil({position}) AND floor({position}) < count_before + count"
        for position in positions.values()
    )
    offsets = running_totals(
        buckets.select(*keys, "bucket", "count"), by, ["bucket"], ["count"]
    )
    candidates = join_summary(bucketed, offsets.filter(contains_quantile), bucket_keys)
    candidates = candidates.select(
        *keys, "bucket", "x", "w", "count_before", "count_total"
    )
    ranked = running_totals(materialize(candidates), bucket_keys, ["x"], ["w"])
    quantile_exprs = (
        quantile(position, "x", "count_before + w_before", "w").alias(name)
        for name, position in positions.items()
    )

    merge_exprs = (
        F.expr(f"{function}({name}) AS {name}")
        for name, (function, _) in _AGGREGATE_SPECS.items()
    )
    moments = buckets.groupBy(*keys).agg(*merge_exprs)
    return null_safe_join(
        moments, ranked.groupBy(*keys).agg(*quantile_exprs), by, "left"
    )
