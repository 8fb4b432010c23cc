"""SimHash near-duplicate detection, using the anchor points of a covering code as blocking keys."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hectoscope.llm.arrays import bounded_slices, expand_ranges, iter_utf8_bytes
from hectoscope.llm.components import UnionFind, with_component_min_rank
from hectoscope.llm.covering import CoveringCode
from hectoscope.llm.rows import ROW_KEY, with_row_key
from hectoscope.llm.tiles import replicate_probes_to_tiles
from hectoscope.operators.joins import lookup_join
from hectoscope.sources.scratch import materialize

SHINGLE_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15
_FINGERPRINT_BATCH_SIZE = 2048
_COMPARISON_BATCH_SIZE = 2**20
_PROBES_PER_GROUP = 200_000
# Few of an anchor's probes are also build rows, so a tile holds more probe rows than build rows.
_PROBE_TO_BUILD_RATIO = 32
# Sample one in this many fingerprints to estimate anchor skew. All fingerprints are still compared.
_SKEW_SAMPLE_SIZE = 64


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    A-Z are lowercased, and words are split on ASCII whitespace. Each shingle of ``shingle_words``
    consecutive words, duplicates included, is joined with spaces and hashed with XXH64; a shorter
    text forms a single shingle. A bit is set if it is set in more than half of the hashes. Text
    with no words hashes to zero.
    """

    def compute_fingerprint(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = map(
            xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SHINGLE_SEED)
        )
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            n_shingles += len(bits)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(compute_fingerprint, iter_utf8_bytes(texts)))
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return F.arrow_udf(compute_fingerprints, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    code_blocks: int = 2,
    build_rows_per_tile: int = 1024,
) -> DataFrame:
    """Group documents transitively by fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` in hexadecimal, ``component_id``
    (the minimum id in its group) and ``kept``, which is true for exactly one row per group.

    No match is missed; ``code_blocks`` and ``build_rows_per_tile`` only affect performance. Texts
    that are null or have no words get fingerprint zero and are matched like any other. Rows with
    the same id are separate documents. Null ids sort last, so ``component_id`` is null only if
    every id in the group is null.
    """
    groups = _assign_duplicate_groups(
        with_row_key(docs),
        shingle_words,
        max_distance,
        code_blocks,
        build_rows_per_tile,
    )
    fingerprint = F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    return groups.select(
        "doc_id", fingerprint, F.col("first.doc_id").alias("component_id"), "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    code_blocks: int = 2,
    build_rows_per_tile: int = 1024,
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with their original columns."""
    rows = with_row_key(docs)
    groups = _assign_duplicate_groups(
        rows, shingle_words, max_distance, code_blocks, build_rows_per_tile
    )
    duplicates = materialize(groups.filter("NOT kept").select(*ROW_KEY, "kept"))
    return (
        lookup_join(rows, duplicates, ROW_KEY)
        .filter("kept IS NULL")
        .select("document.*")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    code_blocks: int = 2,
    build_rows_per_tile: int = 1024,
) -> DataFrame:
    """Return enough ``(node, other)`` edges to connect all nodes within ``max_distance`` bits.

    Each distinct fingerprint probes every anchor within the covering radius plus ``max_distance``
    and is compared with that anchor's build rows: the fingerprints assigned to it, flagged
    ``home``. Two blocks give 16 million anchors and, at distance 2, 77 probes per fingerprint. A
    skewed anchor is split across several tasks, replicating each probe once for every
    ``build_rows_per_tile`` build rows. Each task emits a spanning forest instead of all its
    matching pairs.
    """
    # Lookup tables are shipped to every task: 4 MB for two blocks at distance 2, 32 MB at most.
    covering_code = CoveringCode(code_blocks, max_distance)

    def generate_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FINGERPRINT_BATCH_SIZE):
                nodes = batch["node"].slice(start, _FINGERPRINT_BATCH_SIZE).to_numpy()
                node_idx, anchor, is_build = covering_code.anchors(nodes)
                yield pa.record_batch(
                    {"node": nodes[node_idx], "anchor": anchor, "home": is_build}
                )

    def generate_probes(nodes: DataFrame) -> DataFrame:
        return nodes.mapInArrow(
            generate_probe_batches, "node long, anchor long, home boolean"
        )

    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_nodes = materialize(fingerprints.select("node").distinct())
    sampled_nodes = distinct_nodes.filter(
        F.pmod(F.xxhash64(F.lit("crowd"), "node"), F.lit(_SKEW_SAMPLE_SIZE)) == 0
    )
    grids = materialize(
        _plan_tile_grids(generate_probes(sampled_nodes), build_rows_per_tile)
    )
    n_replicas = grids.selectExpr("nvl(sum(copies), 0)").first()[0]
    n_groups = max(4 * n_partitions, math.ceil(n_replicas / _PROBES_PER_GROUP))

    # Each fingerprint fans out to ~100 probes, so partitions must not be sized by input bytes.
    probes = replicate_probes_to_tiles(
        generate_probes(distinct_nodes.repartition(n_partitions, "node")),
        grids,
        ["anchor"],
    )
    groups = probes.groupBy(F.pmod(F.xxhash64("anchor", "tile"), F.lit(n_groups)))
    return groups.applyInArrow(
        lambda group: _compare_fingerprints(group, max_distance),
        "node long, other long",
    )


def _plan_tile_grids(sampled_probes: DataFrame, build_rows_per_tile: int) -> DataFrame:
    """Estimate each anchor's build and probe partition counts and replicated rows (``copies``)."""
    anchor_sizes = sampled_probes.groupBy("anchor").agg(
        (F.count_if("home") * _SKEW_SAMPLE_SIZE).alias("hosts"),
        (F.count("*") * _SKEW_SAMPLE_SIZE).alias("guests"),
    )
    return anchor_sizes.selectExpr(
        "anchor",
        f"greatest(ceil(hosts / {build_rows_per_tile}), 1) AS host_parts",
        f"ceil(guests / {build_rows_per_tile * _PROBE_TO_BUILD_RATIO}) AS guest_parts",
        "guests * host_parts + hosts * (guest_parts - 1) AS copies",
    )


def _assign_duplicate_groups(
    rows: DataFrame,
    shingle_words: int,
    max_distance: int,
    code_blocks: int,
    build_rows_per_tile: int,
) -> DataFrame:
    node = simhash(F.col("document.text"), shingle_words).alias("node")
    fingerprints = materialize(rows.select(*ROW_KEY, node))
    edges = build_fingerprint_edges(
        fingerprints, max_distance, code_blocks, build_rows_per_tile
    )
    ranked = fingerprints.withColumn(
        "rank", F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY)
    )
    return with_component_min_rank(ranked, edges, "rank").withColumn(
        "kept", F.expr("rank = first")
    )


def _compare_fingerprints(probes: pa.Table, max_distance: int) -> pa.Table:
    """Compare each tile's build rows with all its probes; return a spanning forest of matches."""
    probes = probes.sort_by([("anchor", "ascending"), ("tile", "ascending")])
    node, anchor, tile, is_build = (
        probes[c].to_numpy() for c in ("node", "anchor", "tile", "home")
    )
    tile_bounds = np.flatnonzero(
        np.r_[True, (np.diff(anchor) != 0) | (np.diff(tile) != 0), True]
    )
    build_rows = np.flatnonzero(is_build)
    tile_idx = np.searchsorted(tile_bounds, build_rows, side="right") - 1
    tile_starts = tile_bounds[tile_idx]
    tile_sizes = np.diff(tile_bounds)[tile_idx]

    union_find = UnionFind()
    for batch in bounded_slices(tile_sizes, _COMPARISON_BATCH_SIZE):
        build_idx, probe_idx = expand_ranges(tile_starts[batch], tile_sizes[batch])
        left = node[build_rows[batch]][build_idx]
        right = node[probe_idx]
        is_match = (left < right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        union_find.add(left[is_match], right[is_match])
    nodes, roots = union_find.roots()
    return pa.table({"node": nodes[nodes != roots], "other": roots[nodes != roots]})
