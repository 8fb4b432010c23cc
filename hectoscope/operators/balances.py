"""Sums of doubles that support exact retraction of previously added values.

A plain floating-point sum retains rounding errors from retracted values, permanently loses
precision when a very large value is added, and cannot retract infinity. To avoid this, each value
is bucketed by magnitude and split into three integer limbs, whose sums are exact in any order for
up to a trillion values. Missing values go in a null bucket, and each infinity has its own bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import quoted

_LIMBS = ("high", "middle", "low")
_LIMB_BASE = f"{2**23}D"
# A bucket spans 16 powers of two. Its scale is applied in two halves, as it may not fit a double.
_HALF_SCALE = "pow(2, 8 * magnitude)"


def to_balance_entries(
    df: DataFrame, group_cols: Sequence[str], value_col: str, sign: int = 1
) -> DataFrame:
    """Convert each row to a balance entry that adds ``value_col``, or retracts it if ``sign=-1``."""
    x = quoted(value_col)
    magnitude_expr = f"""CASE WHEN isnan({x}) THEN null WHEN {x} = 0 THEN 0D
                         WHEN abs({x}) = double('inf') THEN {x}
                         ELSE rint(log2(abs({x})) / 16) END AS magnitude"""
    scaled_expr = (
        f"if(abs({x}) < double('inf'), {x} / {_HALF_SCALE} / {_HALF_SCALE}, 0D)"
    )
    bucketed_df = df.selectExpr(
        *map(quoted, group_cols),
        magnitude_expr,
        f"{sign * 2**15} * {scaled_expr} AS _scaled",
    )
    return bucketed_df.selectExpr(
        *map(quoted, group_cols),
        "magnitude",
        f"{sign}L AS n",
        "bigint(_scaled) AS high",
        f"bigint((_scaled - high) * {_LIMB_BASE}) AS middle",
        f"bigint(((_scaled - high) * {_LIMB_BASE} - middle) * {_LIMB_BASE}) AS low",
    )


def aggregate_balances(entries_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum entries and existing balances by group and magnitude, dropping rows that net to zero."""
    sum_cols = ["n", *_LIMBS]
    balances_df = entries_df.groupBy(*map(quoted, group_cols), "magnitude").agg(
        *(F.sum(c).alias(c) for c in sum_cols)
    )
    return balances_df.filter(" OR ".join(f"{name} != 0" for name in sum_cols))


def balance_total() -> Column:
    """Return an aggregate that totals a group's balances, or is null if all values are missing."""
    scaled_expr = f"((low / {_LIMB_BASE} + middle) / {_LIMB_BASE} + high) / {2**15}"
    finite_expr = f"{scaled_expr} * {_HALF_SCALE} * {_HALF_SCALE}"
    return F.expr(f"sum(if(abs(magnitude) = double('inf'), magnitude, {finite_expr}))")
