"""Unique row keys and cumulative offsets that scale to arbitrarily large groups."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hectoscope.functions.columns import column
from hectoscope.operators.joins import lookup_join
from hectoscope.sources.scratch import materialize

# Composite key that uniquely identifies a row returned by ``with_row_key``. ``doc_id`` is nullable.
ROW_KEY = ("doc_id", "twin")

_COPIES_PER_STEP = 10_000


def row_as_struct(docs: DataFrame) -> Column:
    """Pack all columns of ``docs`` into a struct named ``document``."""
    return F.struct(*map(column, docs.columns)).alias("document")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return rows as ``(doc_id, twin, document)``, where ``twin`` disambiguates duplicate ids.

    ``twin`` is 0 for a unique id and depends only on the table's content, so keys are deterministic
    across task retries and reruns. If all ids are unique, the only cost is one scan of ``doc_id``.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), row_as_struct(docs)
    )
    default_tiebreaker = F.lit(0).cast("long").alias("twin")
    duplicate_ids = (
        rows.groupBy("doc_id").agg((F.count("*") > 1).alias("shared")).filter("shared")
    )
    if duplicate_ids.isEmpty():
        return rows.select("doc_id", default_tiebreaker, "document")

    flagged = lookup_join(rows, materialize(duplicate_ids), ["doc_id"])
    variants = flagged.filter("shared").groupBy("doc_id", "document").count()
    variants = materialize(variants.withColumn("digest", F.md5(F.to_json("document"))))
    chunk_starts = F.sequence(
        "before", F.expr("before + count - 1"), F.lit(_COPIES_PER_STEP)
    )
    copy_indices = F.expr(
        f"sequence(step, least(step + {_COPIES_PER_STEP}, before + count) - 1)"
    )
    duplicate_rows = (
        with_cumulative_offset(variants, [], ["digest"], F.col("count"))
        .withColumn("step", F.explode(chunk_starts))
        .repartition("step")
        .select("doc_id", F.explode(copy_indices).alias("twin"), "document")
    )
    unique_rows = flagged.filter("shared IS NULL").select(
        "doc_id", default_tiebreaker, "document"
    )
    return unique_rows.unionByName(materialize(duplicate_rows))


def with_cumulative_offset(
    df: DataFrame,
    group_cols: Sequence[str],
    key: Sequence[str],
    size: Column,
    seed: int = 0,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``size`` per group, in a seeded random order.

    ``key`` must be unique within a group. Pass a materialized DataFrame, as it is read twice. Rows
    are hashed into on the order of sqrt(row count) buckets, so both the rows per bucket and the
    buckets per group stay small, even if one group contains every row.
    """
    row_hash = F.xxhash64(F.lit(seed), *key)
    bucket = F.pmod(row_hash, F.lit(math.isqrt(df.count()) // 2 + 1))
    bucketed = df.withColumns(
        {"_lane": bucket, "_draw": row_hash, "_size": size.cast("long")}
    )

    def exclusive_prefix_sum(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("_size").over(
            window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - F.col("_size")

    # Start each bucket with a row holding the total of earlier buckets, so rows shuffle only once.
    bucket_totals = bucketed.groupBy("_lane", *group_cols).agg(
        F.sum("_size").alias("_size")
    )
    bucket_offsets = bucket_totals.withColumn(
        "_size", exclusive_prefix_sum(group_cols, ["_lane"])
    )
    combined = bucketed.unionByName(bucket_offsets, allowMissingColumns=True)
    with_offsets = combined.withColumn(
        "before", exclusive_prefix_sum(["_lane", *group_cols], ["_draw", *key])
    )
    return with_offsets.filter("_draw IS NOT NULL").select(*df.columns, "before")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if used inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]
