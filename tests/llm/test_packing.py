"""Tests for tokenization, packing pattern fitting and sequence packing."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hectoscope.llm import queries, tokens
from hectoscope.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from hectoscope.llm.patterns import fit_repeats, plan_layouts
from hectoscope.llm.tokens import TokenEncoder, pack_token_ids
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import assert_rows


def tokenizer_file(name=queries.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece, start, len(chunk), pack_token_ids(chunk)


def count_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "_MOST_CACHED_WORDS", 500)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TokenEncoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    parts = [*"aZßÉÿİΣ7.,'!× \t\n\x0b\x0c\x1c\x85\u00a0\u0301\u3000語\U0001f37a\0"]
    parts += ["the", "'s", "ING", "<|endoftext|>"]
    rng = random.Random(8)
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode()) == pack_token_ids(expected), text


def test_fit_repeats_satisfies_nnls_optimality_conditions():
    rng = np.random.default_rng(2)
    patterns = rng.integers(0, 30, (120, 3))
    demand = rng.integers(0, 10, 30) ** 3.0
    weights = rng.uniform(0.2, 1, 30)
    matrix = np.stack(
        [np.bincount(pattern, minlength=30) for pattern in patterns], axis=1
    )
    x = fit_repeats(patterns, demand, weights)
    neg_gradient = matrix.T @ (weights**2 * (demand - matrix @ x))
    assert (
        x.min() == 0
        and neg_gradient.max() < 1e-3
        and np.abs(neg_gradient[x > 0]).max() < 1e-3
    )


def test_patterns_find_a_perfect_packing_that_best_fit_alone_misses():
    layouts = plan_layouts({51: 600, 27: 600, 26: 600, 23: 1200}, 100, depth=4)
    assert sum(layout.repeats for layout in layouts) == 900


@settings(deadline=None, max_examples=60)
@given(st.integers(1, 90), st.integers(1, 40), st.data())
def test_plan_allocates_one_slot_per_piece(capacity, n_classes, data):
    counts = st.sampled_from([1, 2, 3, 50, 10**11])
    histogram = data.draw(st.dictionaries(st.integers(1, capacity), counts))
    slot_counts = Counter()
    for padding, runs, repeats in plan_layouts(
        histogram, capacity, n_classes=n_classes
    ):
        assert repeats > 0 and 0 <= padding == capacity - sum(
            n * n_pieces for n, n_pieces in runs
        )
        for length, n_pieces in runs:
            slot_counts[length] += n_pieces * repeats
    assert slot_counts == histogram


def test_sequences_preserve_token_ids_of_edge_case_documents(spark, any_size):
    rows = [
        *edge_case_rows(),
        *((i, random_text(i, i)) for i in range(80)),
        (99, "a " * 127),
    ]
    packed = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), tokenizer_file(), 128, 1), 128
    )
    expected = list(tokenize_and_chunk(rows, 128))
    assert_rows(packed.select("doc_id", "piece", "start", "length", "ids"), expected)
    sequences = assemble_sequences(packed).collect()
    assert len(sequences) == count_sequences(packed.collect(), 128)
    unpacked = [
        (piece.doc_id, piece.start, ids[4 * piece.offset :][: 4 * piece.length])
        for _, ids, pieces in sequences
        for piece in pieces
    ]
    assert Counter(unpacked) == Counter(
        (doc_id, start, ids) for doc_id, _, start, _, ids in expected
    )


def test_empty_input_produces_no_pieces(spark):
    assert pack_pieces(
        tokenize_into_pieces(documents(spark, []), tokenizer_file(), 64, 1), 64
    ).isEmpty()


def test_packed_pieces_is_within_one_sequence_of_lower_bound(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    expected = list(tokenize_and_chunk(zip(*table.to_pydict().values()), 4096))
    packed = queries.packed_pieces(spark, sample).collect()
    assert sorted(row[:5] for row in packed) == sorted(
        (*x[:4], zlib.crc32(x[4])) for x in expected
    )
    assert (
        count_sequences(packed, 4096)
        <= math.ceil(sum(x[3] for x in expected) / 4096) + 1
    )
