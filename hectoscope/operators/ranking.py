"""Running totals, ranks and top-k lists within groups of any size."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hectoscope.functions.columns import to_ddl, quoted
from hectoscope.operators.joins import (
    join_summary,
    lookup_join,
    materialize_for_size_stats,
)
from hectoscope.sizing import fits_task
from hectoscope.sources.scratch import materialize


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    count_cols: Sequence[str] = ("n",),
) -> DataFrame:
    """Add each group's exclusive running sum ``<count>_before`` and total ``<count>_total``.

    ``count_cols`` must be non-null and non-negative. ``order_by`` sorts ascending and should be
    unique within a group, like the values of a frequency table. Pass a materialized DataFrame so
    that its size is known.

    Large inputs are split into range partitions of roughly equal size. Each partition computes a
    local running sum and adds the total of the preceding partitions, so no task processes more
    than one partition, regardless of group size.
    """
    if fits_task(df):
        return window_totals(df, by, order_by, count_cols)

    sort_cols = list(map(quoted, [*by, *order_by]))
    partitioned_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    partitioned_df = _cumsum_within_partitions(partitioned_df, count_cols)
    # Range boundaries are sampled, so materialize to give both consumers the same partitions.
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )

    join_keys = [*by, "_range"]
    subtotals_df = partitioned_df.groupBy(*map(quoted, join_keys)).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in count_cols),
        *(F.expr(f"min({name}_in_task) AS {name}_start") for name in count_cols),
    )
    offsets_df = window_totals(subtotals_df, by, ["_range"], count_cols).drop(
        *count_cols
    )
    return join_summary(partitioned_df, offsets_df, join_keys).selectExpr(
        *map(quoted, df.columns),
        *(
            f"{name}_before + {name}_in_task - {name}_start AS {name}_before"
            for name in count_cols
        ),
        *(f"{name}_total" for name in count_cols),
    )


def window_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    count_cols: Sequence[str],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`running_totals` with a window, for groups small enough to sort in one task.

    Columns in ``totals`` get a group total but no running sum.
    """
    window = f"PARTITION BY {', '.join(map(quoted, by))} ORDER BY {', '.join(map(quoted, order_by))}"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    full_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return df.selectExpr(
        "*",
        *(
            f"nvl(sum({name}) OVER ({preceding_window}), 0) AS {name}_before"
            for name in count_cols
        ),
        *(
            f"sum({name}) OVER ({full_window}) AS {name}_total"
            for name in [*count_cols, *totals]
        ),
    )


def count_below(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """For each named SQL expression, add a column counting the rows with a smaller value.

    The count is null where the expression is null. Equal values are aggregated first, so ties add
    no cost. ``df`` is read twice, so pass a materialized DataFrame.
    """
    value_exprs = [f"double({expression})" for expression in measures.values()]
    counts_df = (
        df.selectExpr(
            f"posexplode(array({', '.join(value_exprs)})) AS (measure, _value)"
        )
        .filter("_value IS NOT NULL")
        .groupBy("measure", "_value")
        .agg(F.count("*").alias("n"))
    )
    ranks_df = materialize(
        running_totals(materialize(counts_df), ["measure"], ["_value"])
    )
    for i, (name, value_expr) in enumerate(zip(measures, value_exprs)):
        lookup_df = ranks_df.filter(f"measure = {i}").select(
            "_value", F.col("n_before").alias(name)
        )
        keyed_df = df.selectExpr("*", f"{value_expr} AS _value")
        df = lookup_join(
            keyed_df, materialize_for_size_stats(lookup_df), ["_value"]
        ).drop("_value")
    return df


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    alias: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based row number in the column ``alias``.

    Spark keeps ``k`` rows per group in each task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, by)).orderBy(*order_by)
    )
    return df.withColumn(alias, row_number).filter(F.col(alias) <= k)


def _cumsum_within_partitions(df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Add ``<count>_in_task``, the exclusive running sum per partition, without a shuffle."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = dict.fromkeys(count_cols, 0)
        for batch in batches:
            for name in count_cols:
                counts = batch[name].to_numpy()
                prefix_sums = offsets[name] + counts.cumsum() - counts
                batch = batch.append_column(f"{name}_in_task", pa.array(prefix_sums))
                offsets[name] += counts.sum()
            yield batch

    input_types = dict(df.dtypes)
    cumsum_types = {f"{name}_in_task": input_types[name] for name in count_cols}
    return df.mapInArrow(accumulate, to_ddl(input_types | cumsum_types))
