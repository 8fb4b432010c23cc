"""Tests that sharding, packing, mixing, deduplication and training are stable under stage retry."""

from __future__ import annotations

import pytest

from hectoscope.llm import queries
from tests.support import assert_same_table


@pytest.mark.parametrize(
    "query",
    [
        queries.shuffled_shards,
        queries.packed_pieces,
        queries.mixed_words,
        queries.simhash_groups,
        queries.embedding_groups,
        queries.pseudo_likelihoods,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_after_shuffle_output_loss(request, spark, sample, query):
    expected = query(spark, sample).toArrow()
    request.getfixturevalue("losing_shuffle_output")
    assert_same_table(query(spark, sample), expected)
