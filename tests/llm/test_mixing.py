"""Tests for source mixing: word targets, shard slots and word sampling."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from hectoscope.functions.frames import literal_frame
from hectoscope.llm import queries
from hectoscope.llm.mixing import assign_cyclic_weights, mix_sources
from tests.llm.support import documents, edge_case_rows
from tests.support import LARGE_DATA_CONF, assert_rows, assert_same_table, settings

WORDS_PER_SOURCE = {"a": 1000, "b": 5000, "c": 4000, None: 2000}


def numbered_rows():
    """Return 20 documents per source, with each word formatted as ``doc_id:position``."""
    sizes = [
        (source, n // 20 + delta)
        for source, n in WORDS_PER_SOURCE.items()
        for delta in (-9, 9) * 10
    ]
    return [
        (i, " ".join(f"{i}:{n}" for n in range(size)), source)
        for i, (source, size) in enumerate(sizes)
    ]


def build_mix_plan(docs):
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, (3, 1, 2)),
        1.5,
        block_words=32,
        shard_blocks=8,
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(documents(spark, numbered_rows()))


def test_excess_from_capped_sources_is_redistributed_by_weight(mix):
    # 18,000 words split 3:1:2:3. With a and null capped, c gets 8,000 of the rest, exactly its cap.
    expected = [
        ("a", 1000, 2000.0),
        ("b", 5000, 4000.0),
        ("c", 4000, 8000.0),
        (None, 2000, 4000.0),
    ]
    assert_rows(mix.targets, expected)
    sampled_totals = mix.usage().groupBy("source").sum("taken")
    assert_rows(
        sampled_totals, [(source, int(target)) for source, _, target in expected]
    )


def test_blocks_are_full_and_words_appear_at_most_once_per_epoch(mix):
    blocks = mix.blocks().collect()
    block_words = [
        [word for part in block.parts for word in part.text.split()] for block in blocks
    ]
    assert sum(len(words) != 32 for words in block_words) <= 2 * len(WORDS_PER_SOURCE)
    counts = Counter(word for words in block_words for word in words)
    source_repeats = {(int(word.split(":")[0]) // 20, n) for word, n in counts.items()}
    assert source_repeats == {(0, 2), (1, 1), (2, 2), (3, 2)}

    words_per_doc = Counter(int(word.split(":")[0]) for word in counts.elements())
    assert_rows(
        mix.usage().select("doc_id", "taken"),
        [(i, words_per_doc[i]) for i in range(80)],
    )
    assert (
        Counter(word for row in mix.excerpts().collect() for word in row.text.split())
        == counts
    )


def test_shards_are_balanced_and_mix_sources_randomly(mix):
    shards = defaultdict(dict)
    for row in mix.slots.collect():
        shards[row.shard][row.slot] = row
    assert sorted(shards) == list(range(len(shards))) and len(shards) > 64
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert {len(slots) for slots in shards.values()} <= {7, 8}
    c_counts = [
        sum(row.source == "c" for row in shards[n].values()) for n in range(len(shards))
    ]
    assert (
        len(set(c_counts)) > 3
        and abs(sum(c_counts[: len(c_counts) // 2]) / sum(c_counts) - 0.5) < 0.1
    )
    unused = set(range(156)) - {
        row.block for row in mix.slots.where("source = 'b'").collect()
    }
    assert min(unused) < 40 and max(unused) > 116


def test_mix_is_independent_of_partitioning_and_row_order(spark, mix):
    with settings(spark, LARGE_DATA_CONF):
        assert_same_table(
            build_mix_plan(documents(spark, numbered_rows()[::-1])).spans(), mix.spans()
        )


def test_two_full_epochs_emit_edge_case_documents_twice_unchanged(spark):
    docs = documents(spark, edge_case_rows())
    mix_plan = mix_sources(
        docs, assign_cyclic_weights(docs, [1]), share=5, block_words=7
    )
    sizes = [
        (doc_id, text, len((text or "").encode().split()))
        for doc_id, text, _ in edge_case_rows()
    ]
    expected_usage = [(doc_id, size, 2 * size) for doc_id, _, size in sizes]
    assert_rows(mix_plan.usage().select("doc_id", "size", "taken"), expected_usage)
    expected = [
        (doc_id, epoch, text)
        for doc_id, text, size in sizes
        if size
        for epoch in (0, 1)
    ]
    assert_rows(mix_plan.excerpts().drop("document"), expected)


def test_sources_with_zero_or_missing_weight_are_not_sampled(spark):
    docs = documents(spark, [(1, "a b c d", "x"), (2, "e f", "y"), (3, "g h", "z")])
    weights = literal_frame(
        spark, [("x", 1), ("y", 0), ("gone", 9)], source="string", weight="int"
    )
    usage = mix_sources(docs, weights, share=0.75).usage()
    assert_rows(
        usage.select("doc_id", "target", "taken"),
        [(1, 6.0, 6), (2, 0.0, 0), (3, 0.0, 0)],
    )


@pytest.mark.parametrize(
    "rows", [[], edge_case_rows()[:3]], ids=["no documents", "no words"]
)
def test_empty_corpus_has_zero_usage(spark, rows):
    usage = queries.build_training_mix(documents(spark, rows)).usage()
    assert_rows(usage, [(doc_id, 0, 0, 0.0, 0, source) for doc_id, _, source in rows])


def test_mixed_words_meets_targets_to_the_nearest_word(spark, sample):
    usage = queries.mixed_words(spark, sample).toPandas()
    sources = usage.groupby("source").agg({"target": "first", "taken": "sum"})
    assert (sources.target - sources.taken).abs().max() <= 0.5
    assert sources.target.sum() == pytest.approx(1.5 * usage["size"].sum())
    assert (usage.taken <= 2 * usage["size"]).all()
