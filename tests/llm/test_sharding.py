"""Tests that the two-pass shuffle preserves all rows, balances shards and is reproducible."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from hectoscope.llm import queries
from hectoscope.llm.sharding import shuffle_into_shards
from hectoscope.sources.commits import current_folder
from tests.llm.support import document_table, documents, edge_case_rows
from tests.support import assert_rows, assert_same_table


def get_ordered_doc_ids(shards):
    return [
        row.document.doc_id for row in sorted(shards.collect(), key=lambda row: row[:2])
    ]


def test_shards_contain_every_row_once_in_contiguous_slots(spark, tmp_path):
    docs = documents(spark, [*edge_case_rows(), *((i, "a copy") for i in range(200))])
    shards = shuffle_into_shards(docs, 5, str(tmp_path), bucket_bytes=20_000)
    assert_same_table(shards.select("document.*"), docs)
    sizes = Counter(row.shard for row in shards.collect())
    assert sorted(sizes.values()) == [42, 43, 43, 43, 43]
    for shard, size in sizes.items():
        stored = pq.read_table(f"{current_folder(spark, str(tmp_path))}/shard={shard}")
        assert sorted(stored["slot"].to_pylist()) == list(range(size))


def test_order_is_random_and_depends_only_on_seed(spark):
    def shuffle_ids(ids, seed):
        docs = ids.selectExpr("id AS doc_id", "'same' AS text")
        return get_ordered_doc_ids(
            shuffle_into_shards(docs, 3, seed=seed, bucket_bytes=4000)
        )

    order = shuffle_ids(spark.range(2000, numPartitions=2), seed=1)
    assert shuffle_ids(spark.range(1999, -1, -1, numPartitions=5), seed=1) == order
    other_order = shuffle_ids(spark.range(2000), seed=2)
    positions = np.argsort(order)
    for a, b in [
        (positions, np.arange(2000)),
        (positions, np.argsort(other_order)),
        (order[1:], order[:-1]),
    ]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.08


def test_duplicate_rows_are_distributed_across_shards(spark):
    docs = spark.range(900).selectExpr(
        "if(id < 300, -1, id) AS doc_id", "'same' AS text"
    )
    shards = shuffle_into_shards(docs, 3, bucket_bytes=1000).filter(
        "document.doc_id = -1"
    )
    assert all(70 < n < 130 for _, n in shards.groupBy("shard").count().collect())


def test_empty_input_produces_no_shards(spark):
    assert shuffle_into_shards(documents(spark, []), 4).isEmpty()


def test_shuffled_shards_reports_sizes_and_checksums(spark, tmp_path):
    pq.write_table(
        document_table([(1, "é"), (2, None)]), tmp_path / "documents.parquet"
    )
    result = queries.shuffled_shards(spark, str(tmp_path))
    expected = [
        (1, 10, zlib.crc32("é".encode()), "rows", 0, None),
        (2, 8, 0, "rows", 0, None),
    ]
    assert_rows(result.drop("shard"), expected)
