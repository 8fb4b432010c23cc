"""Tests for SimHash fingerprints, the covering code and near-duplicate groups vs. brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from hectoscope.functions.frames import literal_frame
from hectoscope.llm.covering import GENERATOR, CoveringCode
from hectoscope.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from hectoscope.llm.tiles import replicate_probes_to_tiles
from tests.llm.support import (
    components,
    documents,
    min_non_null,
    edge_case_rows,
    random_text,
)
from tests.support import assert_rows


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def cluster_fingerprints(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    edges = (
        (i, j)
        for (i, a), (j, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return components(len(fingerprints), edges)


def flip_random_bits(fingerprint, n_bits, rng):
    return (
        fingerprint + 2**63 ^ sum(1 << n for n in rng.sample(range(64), n_bits))
    ) - 2**63


def test_anchors_are_exactly_the_codewords_within_hamming_radius():
    codewords = np.zeros(1, np.int64)
    for shift in range(12):
        codewords = np.concatenate([codewords, codewords ^ GENERATOR << shift])
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, 4)
    input_index, anchor, is_nearest = CoveringCode(blocks=2, distance=2).anchors(
        fingerprints
    )
    for i, fingerprint in enumerate(fingerprints):
        low, high = (
            np.bitwise_count(np.sort(codewords) ^ (fingerprint >> n) % 2**23)
            for n in (0, 23)
        )
        distances = (low[:, None] + high).ravel()
        assert (
            sorted(anchor[input_index == i])
            == np.flatnonzero(distances <= 6 + 2).tolist()
        )
        assert anchor[(input_index == i) & is_nearest].tolist() == [distances.argmin()]


@pytest.mark.parametrize(
    ("blocks", "distance", "anchor_rows"),
    [(1, 3, 100), (2, 2, 100), (3, 1, 100), (2, 2, 3)],
)
def test_fingerprint_edges_match_brute_force_components(
    spark, blocks, distance, anchor_rows
):
    rng, fingerprints = random.Random(blocks), []
    for _ in range(60):
        fingerprints.append(rng.randrange(-(2**63), 2**63))
        for _ in range(5):
            fingerprints.append(
                flip_random_bits(
                    fingerprints[-1], rng.choice([distance, distance + 1]), rng
                )
            )
    fingerprints = list(
        {
            *fingerprints,
            *(flip_random_bits(-1, rng.randrange(5), rng) for _ in range(700)),
        }
    )
    nodes = literal_frame(spark, [(x,) for x in fingerprints], node="long")
    edges = build_fingerprint_edges(nodes, distance, blocks, anchor_rows).collect()
    actual = components(
        len(fingerprints),
        ((fingerprints.index(a), fingerprints.index(b)) for a, b in edges),
    )
    assert actual == cluster_fingerprints(fingerprints, distance)


def test_tiles_cover_all_pairs_with_one_probe_replica_per_build_partition(
    spark, any_size
):
    probes = spark.range(600).selectExpr(
        "id AS node", "id % 2 AS anchor", "id < 40 AS home"
    )
    grids = literal_frame(
        spark, [(0, 2, 9)], anchor="long", host_parts="long", guest_parts="long"
    )
    replicas = replicate_probes_to_tiles(probes, grids, ["anchor"]).collect()
    expected = {node: 1 if node % 2 else 10 if node < 40 else 2 for node in range(600)}
    assert Counter(row.node for row in replicas) == expected

    tiles = defaultdict(list)
    for row in replicas:
        tiles[row.anchor, row.tile].append(row)
    assert Counter(anchor for anchor, _ in tiles) == {0: 18, 1: 1}
    pairs = {
        (a.node, b.node)
        for rows in tiles.values()
        for a, b in product(rows, rows)
        if a.home
    }
    assert pairs == {
        (a, b) for a, b in product(range(40), range(600)) if a % 2 == b % 2
    }


def test_groups_exact_duplicates_near_duplicates_and_edge_cases(spark, any_size):
    rows = [
        (i, f"{random_text(i % 6, 400)} {random_text(i, i % 4)}") for i in range(60)
    ]
    rows += [(60, rows[0][1].upper()), (None, rows[1][1]), *edge_case_rows()]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    groups = cluster_fingerprints(fingerprints, 2)
    assert any(len({fingerprints[i] for i in group}) > 2 for group in groups)
    min_ids = [min_non_null(rows[i][0] for i in group) for group in groups]
    expected = [
        (row[0], f"{x:016x}", min_id)
        for row, x, min_id in zip(rows, fingerprints, min_ids)
    ]

    docs = documents(spark, rows)
    assert_rows(find_near_duplicate_groups(docs).drop("kept"), expected)
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert_rows(
        deduped.select("doc_id"),
        [(min_ids[i],) for i in {min(group) for group in groups}],
    )


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
