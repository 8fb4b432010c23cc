"""Histograms and Gaussian kernel density estimates (KDE).

Both take a ``value`` column weighted by ``n``: either a frequency table or raw rows with weight 1.
They scan the input twice and shuffle only per-bin totals, regardless of cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import quoted
from hectoscope.functions.numeric import equal_width_bin, is_finite
from hectoscope.operators.joins import (
    lookup_join,
    materialize_for_size_stats,
    null_safe_join,
)
from hectoscope.sources.scratch import materialize

BINS = 30
POINTS = 200
MIN_DENSITY = 1e-300


class Expansion(NamedTuple):
    """Accuracy settings for the series expansion used by :func:`kernel_density`."""

    cells_per_bandwidth: int
    terms: int
    reach: float


# Accurate to 11 digits, even in the far tails. Beyond 39 bandwidths the kernel underflows a double.
EXACT = Expansion(cells_per_bandwidth=16, terms=16, reach=39.0)

# Accurate to 0.2% and never negative. Beyond 10 bandwidths even 10^15 values are negligible.
APPROXIMATE = Expansion(cells_per_bandwidth=8, terms=5, reach=10.0)


def histogram(values: DataFrame, by: Sequence[str], bins: int = BINS) -> DataFrame:
    """Count each group's finite values as ``n`` in equal-width bins with edges ``lo`` and ``hi``.

    The bins span the group's range, or one unit centred on a constant. Empty bins are included.
    """
    keys = list(map(quoted, by))
    values = values.filter(is_finite("value"))
    min_max = values.groupBy(*keys).agg(
        F.min("value").alias("a"), F.max("value").alias("b")
    )
    bounds = materialize_for_size_stats(
        min_max.selectExpr(
            *keys, "if(a = b, a - 0.5D, a) AS a", "if(a = b, b + 0.5D, b) AS b"
        )
    )
    binned = lookup_join(values, bounds, by, "inner").select(
        *keys, "a", "b", equal_width_bin("value", "a", "b", bins).alias("bin"), "n"
    )
    empty_bins = bounds.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin", "0L AS n"
    )
    counts = binned.unionByName(empty_bins).groupBy(*keys, "bin")
    counts = counts.agg(
        F.first("a").alias("a"), F.first("b").alias("b"), F.sum("n").alias("n")
    )
    return counts.selectExpr(
        *keys,
        "bin",
        f"a + bin * (b - a) / {bins} AS lo",
        f"a + (bin + 1) * (b - a) / {bins} AS hi",
        "n",
    )


def kernel_density(
    values: DataFrame,
    summary: DataFrame,
    by: Sequence[str],
    cut: float = 0.0,
    points: int = POINTS,
    expansion: Expansion = EXACT,
) -> DataFrame:
    """Estimate each group's ``density`` at ``points`` grid points ``x``, indexed by ``i``.

    ``summary`` holds the ``count``, ``std``, ``min`` and ``max`` of the groups to include. Each
    curve extends ``cut`` bandwidths past the data on both sides and requires at least two distinct
    values. The ``bandwidth`` follows Scott's rule.

    Evaluating every kernel at every grid point would cost 200 exponentials per value, so this uses
    the fast Gauss transform (Greengard and Strain, 1991). A value ``t`` bandwidths from the centre
    of its cell contributes ``exp(-z^2/2) * exp(-t^2/2) * exp(z*t)`` to a point ``z`` bandwidths
    from that centre. Expanding the last factor as a power series reduces each cell to a few sums.
    """
    keys = list(map(quoted, by))
    last_index = points - 1
    resolution = expansion.cells_per_bandwidth
    powers = range(expansion.terms)
    radius = expansion.reach
    grids = summary.filter("min < max AND std > 0").selectExpr(
        *keys,
        "count",
        "std * pow(count, -0.2D) AS bandwidth",
        f"min - {cut}D * bandwidth AS start",
        f"max - min + {2 * cut}D * bandwidth AS span",
    )
    grids = materialize(grids)

    cell_coefficients = (
        lookup_join(values.filter(is_finite("value")), grids, by, "inner")
        .selectExpr("*", "(value - start) / bandwidth AS place")
        .selectExpr(
            "*",
            f"rint(place * {resolution}) / {resolution} AS centre",
            "place - centre AS t",
        )
        .selectExpr("*", "n * exp(-0.5D * t * t) AS w")
        .groupBy(*keys, "centre")
        .agg(
            F.expr(f"max(span / bandwidth) / {last_index} AS step"),
            *(F.expr(f"sum(w{' * t' * k}) / factorial({k}) AS s{k}") for k in powers),
        )
    )

    min_index_sql = f"int(greatest(0, floor((centre - {radius}D) / step)))"
    max_index_sql = f"int(least({last_index}, ceil((centre + {radius}D) / step)))"
    series_sql = " + z * (".join(f"s{k}" for k in powers) + ")" * powers[-1]
    kernel_sums = (
        cell_coefficients.selectExpr(
            "*", f"explode(sequence({min_index_sql}, {max_index_sql})) AS i"
        )
        .selectExpr("*", "i * step - centre AS z")
        .groupBy(*keys, "i")
        .agg(F.expr(f"sum(exp(-0.5D * z * z) * ({series_sql})) AS mass"))
    )

    grid_points = grids.selectExpr("*", f"explode(sequence(0, {last_index})) AS i")
    density_sql = "mass / (count * bandwidth * sqrt(2 * pi()))"
    return null_safe_join(grid_points, kernel_sums, [*by, "i"], "left").selectExpr(
        *[*keys, "count", "span", "bandwidth", "i"],
        f"start + i * span / {last_index} AS x",
        f"if({density_sql} >= {MIN_DENSITY}, {density_sql}, 0D) AS density",
    )


def kernel_density_from_rows(
    df: DataFrame,
    by: Sequence[str],
    col_name: str,
    cut: float = 0.0,
    expansion: Expansion = EXACT,
) -> DataFrame:
    """Compute :func:`kernel_density` for a column's finite values directly from raw rows."""
    keys = list(map(quoted, by))
    value_sql = f"double({quoted(col_name)}) AS value"
    values = df.filter(is_finite(col_name)).selectExpr(*keys, value_sql, "1L AS n")
    summary = values.groupBy(*keys).agg(
        F.count("*").alias("count"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return kernel_density(values, summary, by, cut, expansion=expansion)


def histogram_overlay(
    curves: DataFrame, by: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Return the curves with their density also ``scaled`` to histogram counts. Assumes ``cut=0``."""
    scaled_sql = f"density * count * span / {bins} AS scaled"
    return curves.selectExpr(*map(quoted, by), "i", "x", "density", scaled_sql)
