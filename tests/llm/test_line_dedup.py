"""Tests for line deduplication, index inserts and deletes, and the cuckoo filter."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from hectoscope.llm import queries
from hectoscope.llm.cuckoo import CuckooFilter
from hectoscope.llm.line_dedup import LineIndex, restore_text
from tests.llm.support import (
    document_table,
    documents,
    edge_case_rows,
    random_text,
    query,
)
from tests.support import assert_rows, assert_same_table, settings


def boilerplate_rows():
    """Generate documents from a shared pool of lines, with frequencies straddling the threshold."""
    rng = random.Random(5)
    pool = [random_text(seed, 12) for seed in range(60)] + ["short", ""]
    variants = [str, str.upper, " {}\r".format, "\u00a0{}".format]
    lines = (
        [rng.choice(variants)(x) for x in rng.choices(pool, k=6)] for _ in range(70)
    )
    return list(enumerate(map("\n".join, lines)))


def make_keys_df(spark, start, end, change=1):
    exprs = ["xxhash64(id, 1) AS high", "xxhash64(id, 2) AS low", f"{change} AS change"]
    return spark.range(start, end).selectExpr(*exprs)


@pytest.mark.parametrize(
    "task_bytes", ["64m", "1k"], ids=["filter in tasks", "filter too large"]
)
def test_keeps_common_line_only_in_largest_document(spark, task_bytes):
    long, short = "É" * 39 + "x", "é" * 39
    rows = [
        (1, f"{long}\na\n\t{long.upper()} "),
        (2, f"{short}\n{long}"),
        (3, f"{long}\n{long}"),
    ]
    rows += [(None, long), (0, f"{long.lower()}\n{short}"), (-1, short), (-2, short)]
    docs = documents(spark, rows)
    with settings(spark, {"spark.hectoscope.maxArrowGroupBytes": task_bytes}):
        deduplicated = LineIndex.build(docs, min_docs=4).deduplicate(docs)
    expected = [
        (1, "a", 3, [0, 2]),
        (2, short, 2, [1]),
        (3, rows[2][1], 2, []),
        (None, "", 1, [0]),
    ]
    expected += [(0, rows[4][1], 2, []), (-1, short, 1, []), (-2, short, 1, [])]
    assert_rows(
        deduplicated.select("doc_id", "text", "n_lines", "removed.line_no"), expected
    )
    assert_rows(deduplicated.select("doc_id", restore_text()), rows)
    assert_same_table(deduplicated.select("document.*"), docs)


@pytest.mark.parametrize(
    "rows", [[], [*boilerplate_rows(), *boilerplate_rows()[:9], *edge_case_rows()]]
)
def test_query_matches_reference_sql(spark, tmp_path, any_size, rows):
    pq.write_table(document_table(rows), tmp_path / "documents.parquet")
    expected = query(queries.DEDUPLICATED_LINES_SQL, documents=document_table(rows))
    assert not rows or sum(expected["n_dropped"].to_pylist()) > 50
    assert_same_table(queries.deduplicated_lines(spark, str(tmp_path)), expected)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rows = boilerplate_rows()
    initial_docs = documents(spark, [*rows[:40], (50, rows[0][1])])
    new_docs = documents(spark, rows[40:])
    LineIndex.build(initial_docs).insert(new_docs).save(str(tmp_path))
    full_index = LineIndex.load(spark, str(tmp_path))
    index = full_index.delete(spark.range(55, 99).toDF("doc_id"))

    remaining_docs = documents(spark, rows[:55])
    rebuilt_index = LineIndex.build(remaining_docs)
    assert_same_table(index.counts, rebuilt_index.counts)
    assert_same_table(
        index.deduplicate(remaining_docs), rebuilt_index.deduplicate(remaining_docs)
    )
    assert_same_table(index.filter.matches(rebuilt_index.counts), rebuilt_index.common)
    assert index.filter.n_keys == rebuilt_index.filter.n_keys < full_index.filter.n_keys


def test_filter_has_no_false_negatives_and_few_false_positives(spark, any_size):
    cuckoo_filter = CuckooFilter.of(make_keys_df(spark, 0, 3000), bucket_bits=6)
    assert cuckoo_filter.shards.count() == cuckoo_filter.n_shards == 24
    assert cuckoo_filter.matches(make_keys_df(spark, 0, 3000)).count() == 3000
    assert cuckoo_filter.matches(make_keys_df(spark, 3000, 43_000)).count() < 20


def test_overfull_filter_retains_all_keys_and_supports_deletes(spark):
    overfull = CuckooFilter.of(make_keys_df(spark, 0, 10), bucket_bits=3).changed(
        make_keys_df(spark, 10, 100)
    )
    assert not overfull.has_room_for(100)
    assert overfull.matches(make_keys_df(spark, 0, 100)).count() == 100
    after_delete = overfull.changed(make_keys_df(spark, 0, 50, change=-1))
    assert_same_table(
        after_delete.matches(make_keys_df(spark, 0, 100)), make_keys_df(spark, 50, 100)
    )
