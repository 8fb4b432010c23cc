"""Outlier detection and box plot statistics based on interquartile range (IQR) fences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import column, quoted
from hectoscope.functions.frames import literal_rows
from hectoscope.functions.numeric import finite, is_finite, percent
from hectoscope.operators.joins import join_summary
from hectoscope.operators.ranking import top_k

# Tukey's rule: an outlier lies more than this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def with_fences(quartiles: DataFrame) -> DataFrame:
    """Add the Tukey fences ``lower`` and ``upper``, computed from ``q1`` and ``q3``."""
    return quartiles.selectExpr(
        "*",
        f"q1 - {IQR_MULTIPLIER}D * (q3 - q1) AS lower",
        f"q3 + {IQR_MULTIPLIER}D * (q3 - q1) AS upper",
    )


def with_outliers(
    values: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the fences, ``outliers`` count and whisker endpoints to each group's summary.

    Outliers are the finite values strictly outside the fences. A whisker ends at the most extreme
    value within its fence, but never inside the box. Groups without finite values are dropped.
    """
    fences = with_fences(summary)
    joined = join_summary(values.filter(is_finite("value")), fences, by)
    passthrough_cols = (
        F.first(quoted(name)).alias(name) for name in fences.columns if name not in by
    )
    return joined.groupBy(*map(quoted, by)).agg(
        *passthrough_cols,
        F.expr("sum(if(value < lower OR value > upper, n, 0)) AS outliers"),
        F.expr("least(first(q1), min(if(value >= lower, value, null))) AS whisker_low"),
        F.expr(
            "greatest(first(q3), max(if(value <= upper, value, null))) AS whisker_high"
        ),
    )


def outlier_summary(
    values: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each group's outlier count and percentage, quartiles, fences, minimum and maximum."""
    keys = list(map(quoted, by))
    stats = with_outliers(
        values, summary.select(*keys, "count", "q1", "q3", "min", "max"), by
    )
    return stats.select(
        *keys,
        "count",
        "outliers",
        percent("outliers", "count").alias("pct_outliers"),
        *map(
            F.expr,
            ["q1 AS Q1", "q3 AS Q3", "q3 - q1 AS IQR", "lower", "upper", "min", "max"],
        ),
    )


def box_plot_stats(
    values: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each group's box plot statistics: quartiles, whiskers and outlier count."""
    keys = list(map(quoted, by))
    stats = with_outliers(
        values, summary.select(*keys, "count", "q1", "median", "q3"), by
    )
    return stats.selectExpr(
        *keys,
        "count AS n",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "outliers AS n_outliers",
    )


def first_outliers(
    df: DataFrame, label_col: str, fences: Mapping[str, tuple[float, float]], k: int
) -> DataFrame:
    """Return the first ``k`` outliers, ordered by ``label_col``, for each column in ``fences``.

    The result has ``col``, a 1-based ``position``, ``index`` (the label as a string) and ``value``.
    """
    fence_rows = [(i, name, *fences[name]) for i, name in enumerate(fences)]
    bounds = literal_rows(fence_rows, i="int", col="string", lo="double", hi="double")
    value_array = F.array(*map(finite, fences)).cast("array<double>")
    outliers = (
        df.select(column(label_col).alias("label"), value_array.alias("cells"))
        .select("*", F.inline(bounds))
        .filter("cells[i] < lo OR cells[i] > hi")
        .selectExpr("col", "label", "cells[i] AS value")
    )
    ranked = top_k(
        outliers, ["col"], [F.asc_nulls_last("label"), "value"], k, "position"
    )
    return ranked.selectExpr("col", "position", "string(label) AS index", "value")
