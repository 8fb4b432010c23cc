"""Window features for panel data, which has one row per entity and period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import quoted
from hectoscope.functions.numeric import null_safe_sum
from hectoscope.functions.periods import month_number, period_code


@dataclass(frozen=True)
class Panel:
    """A panel definition: the entity key columns and the period code column.

    Offsets and windows are measured in rows rather than months unless stated otherwise;
    :meth:`densify` makes the two equivalent. All features share one shuffle and one sort. Each
    series has one row per period regardless of its fact count, so hot keys cannot cause skew.
    """

    entity: Sequence[str]
    period: str

    def totals(self, facts_df: DataFrame, col_name: str, alias: str) -> DataFrame:
        """Build the panel by summing a column per entity and period, excluding null keys."""
        keys = [*map(quoted, self.entity), quoted(self.period)]
        valid_df = facts_df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        return valid_df.groupBy(*keys).agg(null_safe_sum(col_name).alias(alias))

    def shift(self, col_name: str, offset: int) -> Column:
        """Lag a column by ``offset`` rows (lead if negative), returning null outside the series."""
        if offset == 0:
            return F.col(quoted(col_name))
        return self.over(
            f"{'lag' if offset > 0 else 'lead'}({quoted(col_name)}, {abs(offset)})"
        )

    def diff(self, col_name: str, offset: int = 1) -> Column:
        """Return the difference from the value ``offset`` rows earlier."""
        return F.col(quoted(col_name)) - self.shift(col_name, offset)

    def lag_bank(
        self, col_name: str, prefix: str, n_lags: int, step: int = 1
    ) -> dict[str, Column]:
        """Build lags ``<prefix>0`` to ``<prefix><n_lags - 1>`` at row offsets 0, ``step``, etc."""
        return {f"{prefix}{i}": self.shift(col_name, i * step) for i in range(n_lags)}

    def rolling_sum(self, col_name: str, window_size: int) -> Column:
        """Sum up to ``window_size`` rows ending at the current row."""
        return self.over(
            f"sum({quoted(col_name)})", f"ROWS {window_size - 1} PRECEDING"
        )

    def remaining_sum(self, col_name: str) -> Column:
        """Sum the current row and all following rows."""
        # Spark would recompute a CURRENT ROW to UNBOUNDED FOLLOWING frame for every row.
        sum_expr = f"sum({quoted(col_name)})"
        total = self.over(
            sum_expr, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        return (
            total
            - self.over(sum_expr, "ROWS UNBOUNDED PRECEDING")
            + F.col(quoted(col_name))
        )

    def forward_fill(self, col_name: str, limit: int) -> Column:
        """Fill nulls with the last non-null value in the preceding ``limit`` rows."""
        return self.over(f"last({quoted(col_name)}, true)", f"ROWS {limit} PRECEDING")

    def is_latest(self) -> Column:
        """Return whether the current row is the last in its series."""
        return self.shift(self.period, -1).isNull()

    def with_months_since(
        self, df: DataFrame, flag: str, cap: int, alias: str
    ) -> DataFrame:
        """Add calendar months since ``flag`` was last 1, capped at ``cap`` (``cap`` if never 1)."""
        latest = self.over(
            f"max(if({quoted(flag)} = 1, _month, null))", "ROWS UNBOUNDED PRECEDING"
        )
        indexed_df = df.withColumn("_month", month_number(self.period))
        months_since = F.least(F.lit(cap), F.col("_month") - latest)
        return indexed_df.withColumn(alias, months_since).drop("_month")

    def densify(self, df: DataFrame, col_name: str) -> DataFrame:
        """Fill missing months within each series, setting ``col_name`` to 0 and ``filled`` to true.

        All periods must be calendar months. Each row is exploded to cover the gap after it, which
        avoids joining to a calendar table.
        """
        indexed_df = df.withColumn("_month", month_number(self.period))
        spans_df = indexed_df.withColumn("_next", self.shift("_month", -1))
        dense_df = spans_df.selectExpr(
            "*", "explode(sequence(_month, nvl(_next - 1, _month))) AS _each"
        )
        return dense_df.select(
            *map(quoted, self.entity),
            period_code("_each").alias(self.period),
            F.expr(f"if(_each = _month, {quoted(col_name)}, 0D)").alias(col_name),
            F.expr("_each <> _month AS filled"),
        )

    def gaps(self, df: DataFrame, window_size: int) -> DataFrame:
        """Summarize each monthly series: period range, gaps and row windows extended by gaps."""
        indexed_df = df.withColumn("_month", month_number(self.period))
        window_start = self.over("min(_month)", f"ROWS {window_size - 1} PRECEDING")
        gaps_df = indexed_df.withColumns(
            {
                "_gap": F.coalesce(self.diff("_month") - 1, F.lit(0)).cast("bigint"),
                "_reach": F.col("_month") - window_start,
            }
        )
        return gaps_df.groupBy(*map(quoted, self.entity)).agg(
            F.min(quoted(self.period)).alias("first_period"),
            F.max(quoted(self.period)).alias("last_period"),
            F.count("*").alias("n_observed"),
            F.sum("_gap").alias("n_missing"),
            F.expr("count_if(_gap > 0) AS n_gaps"),
            F.max("_gap").alias("longest_gap"),
            F.expr(f"count_if(_reach >= {window_size}) AS n_stretched"),
        )

    def over(self, function: str, frame: str = "") -> Column:
        """Apply a SQL window function, partitioned by entity and ordered by period."""
        partition_by = ", ".join(map(quoted, self.entity))
        window = f"PARTITION BY {partition_by} ORDER BY {quoted(self.period)} {frame}"
        return F.expr(f"{function} OVER ({window})")
