"""Two-pass shuffle that writes a corpus of any size to shards."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from hectoscope.functions.columns import quoted
from hectoscope.llm.permutations import fisher_yates
from hectoscope.llm.rows import ROW_KEY, with_cumulative_offset, with_row_key
from hectoscope.sources.commits import new_result
from hectoscope.sources.scratch import materialize, scratch_scope

_BYTES_PER_FIELD = 8


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    output: str | None = None,
    seed: int = 0,
    bucket_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Write the documents in uniformly random order, partitioned into ``n_shards`` directories.

    The first pass distributes rows by a seeded hash into buckets of about ``bucket_bytes``. The
    second shuffles each bucket in memory with Fisher-Yates and writes it. The concatenated buckets
    define the global order, which is split into shards whose row counts differ by at most one.

    Returns ``(shard, slot, document)``, read back from the ``shard=<n>`` partitions in the current
    result directory of ``output``; slots are contiguous from 0. The order depends on the rows,
    ``seed`` and ``bucket_bytes``, not on input partitioning. Every row gets a slot, regardless of
    nulls. Duplicate texts, ids and rows are shuffled like any others. With fewer rows than shards,
    some shards have no directory.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    spark = docs.sparkSession
    with scratch_scope(spark), new_result(spark, output, "shards") as result_dir:
        rows = with_row_key(docs).withColumn("draw", F.xxhash64(F.lit(seed), *ROW_KEY))
        row_sizes = materialize(
            rows.select("draw", _estimate_row_bytes(docs.schema).alias("bytes"))
        )
        n_rows, n_bytes = row_sizes.selectExpr("count(*)", "nvl(sum(bytes), 1)").first()
        bucket = F.pmod("draw", F.lit(math.ceil(n_bytes / bucket_bytes))).alias(
            "bucket"
        )
        bucket_counts = materialize(row_sizes.groupBy(bucket).count())
        bucket_metadata = with_cumulative_offset(
            bucket_counts, [], ["bucket"], F.col("count"), seed
        ).select("bucket", "before", F.xxhash64("bucket", F.lit(seed)).alias("key"))

        def shuffle_bucket(records: pa.Table, metadata: pa.Table) -> pa.Table:
            # Input order is nondeterministic, so sort first to make the shuffle reproducible.
            sorted_indices = pc.sort_indices(
                records, [(name, "ascending") for name in ROW_KEY]
            )
            permutation = sorted_indices.take(
                fisher_yates(len(records), metadata["key"][0].as_py())
            )
            position = metadata["before"][0].as_py() + np.arange(len(records))
            shard = position * n_shards // n_rows
            slot = position - (shard * n_rows + n_shards - 1) // n_shards
            document = records["document"].take(permutation)
            return pa.table(
                {"slot": slot, "document": document, "shard": shard.astype(np.int32)}
            )

        schema = rows.selectExpr("0L AS slot", "document", "0 AS shard").schema
        bucketed = rows.select(bucket, *ROW_KEY, "document").groupBy("bucket")
        shuffled = bucketed.cogroup(bucket_metadata.groupBy("bucket")).applyInArrow(
            shuffle_bucket, schema
        )
        shuffled.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(result_dir)
    return (
        spark.read.schema(schema)
        .parquet(result_dir)
        .select("shard", "slot", "document")
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size, in bytes, of a ``document`` struct with the given schema."""
    sizes = [F.lit(_BYTES_PER_FIELD * len(schema)).cast("long")]
    for field in schema:
        value = F.col(f"document.{quoted(field.name)}")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            sizes.append(F.zeroifnull(F.octet_length(F.to_json(value))))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(F.zeroifnull(F.octet_length(value)))
    return reduce(add, sizes)
