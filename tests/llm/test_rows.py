"""Tests for row keys, cumulative offsets, permutations and connected components."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hectoscope.functions.frames import literal_frame
from hectoscope.llm.components import connected_components
from hectoscope.llm.permutations import fisher_yates, permuted_index
from hectoscope.llm.rows import with_cumulative_offset, with_row_key
from tests.llm.support import components, documents, edge_case_rows
from tests.support import assert_same_table, settings


def test_row_keys_are_unique_and_independent_of_row_order(spark):
    docs = documents(spark, edge_case_rows())
    keyed = with_row_key(docs)
    assert keyed.select("doc_id", "twin").distinct().count() == len(edge_case_rows())
    assert_same_table(keyed.select("document.*"), docs)
    assert_same_table(with_row_key(documents(spark, edge_case_rows()[::-1])), keyed)


def test_heavily_duplicated_rows_get_consecutive_indices(spark):
    keyed = with_row_key(
        spark.range(25_000).selectExpr("7L AS doc_id", "'same' AS text")
    )
    assert sorted(keyed.select("twin").toArrow()["twin"].to_pylist()) == list(
        range(25_000)
    )


def test_cumulative_offsets_are_contiguous_for_skewed_and_null_keys(spark):
    df = spark.range(900).selectExpr(
        "id", "nullif(least(id % 9, 2), 0) AS g", "id % 4 AS size"
    )
    groups = defaultdict(list)
    for row in with_cumulative_offset(df, ["g"], ["id"], F.col("size")).collect():
        groups[row.g].append((row.before, row.size))
    assert {g: len(spans) for g, spans in groups.items()} == {None: 100, 1: 100, 2: 700}
    for spans in groups.values():
        offsets, sizes = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(sizes[:-1])]


def test_fisher_yates_is_approximately_uniform():
    counts = Counter(tuple(fisher_yates(4, key)) for key in range(4800))
    assert (
        len(counts) == 24 and 140 < min(counts.values()) <= max(counts.values()) < 260
    )


@given(st.integers(1, 600), st.integers(-(2**63), 2**63 - 1))
def test_index_mapping_is_a_permutation(size, key):
    mapped = permuted_index(np.arange(size), np.full(size, size), np.full(size, key))
    assert sorted(mapped) == list(range(size))
    assert size < 20 or mapped.tolist() != list(range(size))


@pytest.mark.parametrize(
    "group_bytes", ["64m", "2k"], ids=["merged at once", "contracted first"]
)
def test_connected_components_of_path_star_and_pair_graphs(spark, group_bytes):
    path = random.Random(1).sample(range(120), 120)
    edges = [
        *pairwise(path),
        *((120, leaf) for leaf in range(121, 200)),
        (200, 201),
        (201, 200),
    ]
    with settings(spark, {"spark.hectoscope.maxArrowGroupBytes": group_bytes}):
        edges_df = literal_frame(spark, [*edges, (202, 202)], node="long", other="long")
        roots = dict(connected_components(edges_df).collect())
    expected = components(202, edges)
    assert sorted(roots) == list(range(202))
    assert all(
        {n for n in roots if roots[n] == roots[node]} == expected[node]
        for node in roots
    )
