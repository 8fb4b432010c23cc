"""Tests for the window network and document pseudo-likelihood, using a synthetic language."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from hectoscope.llm import lm_scoring, queries
from hectoscope.llm.lm_scoring import (
    RARE_TOKEN_ID,
    MaskedModel,
    score_corpus,
    train_masked_model,
)
from hectoscope.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.support import documents, edge_case_rows

SMALL_MODEL_SHAPE = NetworkShape(dims=8, hidden=16, base=8, digits=2)


def generate_sentence(seed, n_words=150):
    """Generate words from a Markov chain in which each word has two possible successors."""
    rng, word_ids = random.Random(seed), [seed % 40]
    while len(word_ids) < n_words:
        word_ids.append((word_ids[-1] * 7 + rng.choice([1, 12])) % 40)
    return [f"w{n}" for n in word_ids]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, " ".join([*generate_sentence(i), f"rare{i}"])) for i in range(2400)]
    return train_masked_model(
        documents(spark, rows), SMALL_MODEL_SHAPE, epochs=2, merges=2
    )


def test_probabilities_sum_to_one_and_use_bidirectional_context(model):
    network = WindowNetwork(SMALL_MODEL_SHAPE, model.parameters)

    def predict_probs(*context):
        tokens = np.array(
            [[*context[:2], token, *context[2:]] for token in range(64)]
        ).ravel()
        return np.exp(network.log_probabilities(tokens, np.arange(2, len(tokens), 5)))

    baseline = predict_probs(5, 6, 7, 8)
    assert baseline.sum() == pytest.approx(1, abs=1e-5)
    assert (
        min(
            np.abs(baseline - x).sum()
            for x in (predict_probs(5, 9, 7, 8), predict_probs(5, 6, 9, 8))
        )
        > 0.1
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    held_out = [generate_sentence(seed) for seed in range(5000, 5030)]
    shuffled = [random.Random(1).sample(words, len(words)) for words in held_out]
    docs = documents(spark, enumerate(map(" ".join, held_out + shuffled)))
    perplexities = [
        row.pseudo_perplexity for row in sorted(model.score(docs).collect())
    ]
    assert max(perplexities[:30]) < 15 and min(perplexities[30:]) > 40


def test_score_is_sum_of_masked_word_log_probabilities(spark, model):
    network = WindowNetwork(SMALL_MODEL_SHAPE, model.parameters)
    token_ids = [
        0,
        0,
        model.vocabulary[b"w3"],
        RARE_TOKEN_ID,
        model.vocabulary[b"w7"],
        0,
        0,
    ]
    log_probs = [
        network.log_probabilities(np.array(token_ids[i : i + 5]), np.array([2]))
        for i in range(3)
    ]
    docs = documents(spark, [(0, "w1 w8"), (1, "W3, unheard w7."), (2, "w9")]).coalesce(
        1
    )
    scored = sorted(model.score(docs).collect())[1]
    assert model.n_rare == 2400 + 40 - 62 and scored.n_words == 3
    assert scored.log_likelihood == pytest.approx(
        np.sum(log_probs) - math.log(2378), rel=1e-5
    )


def test_out_of_vocabulary_probabilities_are_proportional_to_counts(spark, any_size):
    frequent_words = " ".join(f"w{n}" for n in range(62))
    rows = [
        *((i, frequent_words) for i in range(9)),
        (9, "six " * 6 + "twice twice once"),
    ]
    unigram_model = train_masked_model(
        documents(spark, rows), SMALL_MODEL_SHAPE, epochs=0
    )
    eval_docs = documents(
        spark, enumerate(["once", "unheard", "twice", "six", "six six"])
    )
    probs = [
        math.exp(row.log_likelihood)
        for row in sorted(unigram_model.score(eval_docs).collect())
    ]
    base_prob = unigram_model.shares[RARE_TOKEN_ID] / 9
    assert probs == pytest.approx(
        [base_prob, base_prob, 2 * base_prob, 6 * base_prob, (6 * base_prob) ** 2],
        rel=1e-5,
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(str(tmp_path))
    loaded = MaskedModel.load(spark, str(tmp_path))
    docs = documents(spark, [(1, "w3 rare7 w9 x")])
    assert (loaded.vocabulary, loaded.shape) == (model.vocabulary, SMALL_MODEL_SHAPE)
    assert loaded.score(docs).collect() == model.score(docs).collect()


def test_weights_are_independent_of_partitioning(spark):
    docs = documents(
        spark, [(i % 900, " ".join(generate_sentence(i))) for i in range(1000)]
    )
    single_partition, multi_partition = (
        train_masked_model(docs.repartition(n), SMALL_MODEL_SHAPE, merges=1)
        for n in (1, 7)
    )
    assert np.array_equal(single_partition.parameters, multi_partition.parameters)


def test_tree_aggregation_of_replicas_gives_same_weights(spark, monkeypatch):
    docs = documents(spark, [(i, " ".join(generate_sentence(i))) for i in range(100)])
    monkeypatch.setattr(lm_scoring, "_MOST_REPLICA_WORDS", 3000)
    baseline = train_masked_model(docs, SMALL_MODEL_SHAPE, merges=1)
    monkeypatch.setattr(lm_scoring, "_REPLICAS_PER_SUM", 2)
    assert np.array_equal(
        train_masked_model(docs, SMALL_MODEL_SHAPE, merges=1).parameters,
        baseline.parameters,
    )


@pytest.mark.parametrize(
    "rows",
    [[], edge_case_rows()[:3], edge_case_rows()],
    ids=["none", "wordless", "odd"],
)
def test_scores_every_row(spark, rows):
    scores = score_corpus(documents(spark, rows), SMALL_MODEL_SHAPE, merges=1).collect()
    assert len(scores) == len(rows)
    for _, n_words, log_likelihood, perplexity in scores:
        assert (
            -math.inf < log_likelihood < 0 < perplexity
            if n_words
            else (log_likelihood, perplexity) == (0, None)
        )


def test_low_quality_text_has_higher_perplexity(spark, larger_sample):
    scores = queries.pseudo_likelihoods(spark, larger_sample)
    labelled = scores.join(
        queries.read_corpus_table(spark, larger_sample, "labels"), "doc_id"
    )
    low_quality, high_quality = (
        labelled.toPandas().groupby("quality").pseudo_perplexity.median()
    )
    assert low_quality > 2 * high_quality
