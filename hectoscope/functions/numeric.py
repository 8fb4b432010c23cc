"""Expressions for missing values, percentages, bins and correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import quoted

FLAGS_PER_WORD = 63


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise count it and sort it above every number."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, {dtype}(null)) AS {quoted(name)}"
                if dtype in ("float", "double")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def _finite_sql(name: str) -> str:
    return f"{quoted(name)} > double('-inf') AND {quoted(name)} < double('inf')"


def is_finite(name: str) -> Column:
    """Return a filter that drops null, NaN and infinite values and supports predicate pushdown."""
    return F.expr(_finite_sql(name))


def finite(name: str, dtype: str = "double") -> Column:
    """Cast the column to ``dtype``, replacing NaN and infinite values with null."""
    return F.expr(f"CAST(if({_finite_sql(name)}, {quoted(name)}, null) AS {dtype})")


def null_safe_sum(name: str) -> Column:
    """Sum the column, ignoring null and NaN. A group with no values sums to 0."""
    return F.expr(f"coalesce(sum(nanvl({quoted(name)}, 0D)), 0D)")


def percent(part: str, total: str) -> Column:
    """Return ``100 * part / total`` rounded half-even to two decimals; null if ``total`` is 0."""
    return F.expr(f"bround(try_divide(100D * {quoted(part)}, {quoted(total)}), 2)")


def equal_width_bin(name: str, low: str, high: str, n_bins: int) -> Column:
    """Return the value's zero-based index among ``n_bins`` equal-width bins over ``[low, high]``.

    The last bin includes its upper bound. If ``low`` equals ``high``, the middle bin is used.
    """
    x = quoted(name)
    low = quoted(low)
    high = quoted(high)
    return F.expr(
        f"CASE WHEN {x} IS NULL THEN null WHEN {low} = {high} THEN {n_bins // 2} "
        f"ELSE int(least({n_bins - 1}, floor(({x} - {low}) * {n_bins} / ({high} - {low})))) END"
    )


def pearson(x: str, y: str) -> Column:
    """Compute the Pearson correlation of two columns, which must be null in the same rows.

    Returns null if either is constant, whereas Spark's ``corr`` raises or returns rounding noise.
    """
    x, y = quoted(x), quoted(y)
    return F.expr(
        f"if(min({x}) < max({x}) AND min({y}) < max({y}), "
        f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), null)"
    )


def pack_null_flags(names: Sequence[str]) -> dict[str, Column]:
    """Pack the columns' null flags into integer bitmasks to form a compact grouping key.

    Column ``i`` is bit ``i % FLAGS_PER_WORD`` of word ``i // FLAGS_PER_WORD``.
    """
    words = {}
    for start in range(0, len(names), FLAGS_PER_WORD):
        chunk = names[start : start + FLAGS_PER_WORD]
        bits = (
            f"if({quoted(name)} IS NULL, {1 << bit}L, 0L)"
            for bit, name in enumerate(chunk)
        )
        words[f"flags_{len(words)}"] = F.expr(" | ".join(bits))
    return words


def null_flag_sql(words: Sequence[str], position: str) -> str:
    """Return SQL that reads the flag (1 or 0) at ``position`` from :func:`pack_null_flags`."""
    word = f"get(array({', '.join(words)}), int({position} DIV {FLAGS_PER_WORD}))"
    return f"getbit({word}, {position} % {FLAGS_PER_WORD})"
