"""Document fingerprints as Merkle trees over sections and paragraphs.

Equal root hashes mean equal texts. When roots differ, the diff descends only into the changed
sections, and within those only into the changed paragraphs. Trees are smaller than their texts, and
two versions of a corpus can be compared without reading the texts.

A paragraph ends at a line feed, and its leaves are its sentences, so an edit can be located even in
a single-line text. A section ends after a blank paragraph or at a hash-based boundary, on average
every eighth paragraph. Boundaries are content-defined, so an insertion does not shift later ones.
"""

from __future__ import annotations

import bisect
import hashlib
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import accumulate, batched, islice, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hectoscope.llm.arrays import iter_utf8_bytes
from hectoscope.operators.joins import lookup_join
from hectoscope.sources.scratch import materialize

_PARAGRAPHS_PER_SECTION = 8
_SENTENCE_ENDS = (b". ", b"? ", b"! ", "。".encode())
_TREE_BATCH_SIZE = 256

# Node i spans [bounds[i], bounds[i + 1]) of the level below. Leaf bounds are code point offsets.
_LEVELS = ("sections", "paragraphs", "sentences")
_LEVEL_TYPE = pa.struct(
    {"digests": pa.list_(pa.binary()), "bounds": pa.list_(pa.int32())}
)
_TREE_TYPE = pa.struct({"root": pa.string()} | dict.fromkeys(_LEVELS, _LEVEL_TYPE))
_EDIT_TYPE = pa.struct(
    dict.fromkeys(["old_start", "old_end", "new_start", "new_end"], pa.int32())
)
_COMPARISON_TYPE = pa.struct({"likeness": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})

_Level = tuple[list[bytes], list[int]]
_DiffRange = tuple[int, int, int, int]


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree, whose ``root`` is its fingerprint. Null is treated as empty."""

    def build_trees(texts: pa.Array) -> pa.Array:
        batches = batched(map(_build_tree, iter_utf8_bytes(texts)), _TREE_BATCH_SIZE)
        return pa.chunked_array(
            [pa.array(batch, _TREE_TYPE) for batch in batches], _TREE_TYPE
        ).combine_chunks()

    return F.arrow_udf(build_trees, from_arrow_type(_TREE_TYPE))(text)


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two non-null trees and return a struct of ``likeness`` and ``edits``.

    ``likeness`` is the fraction of both texts covered by shared sentences that appear in the same
    order, so it is 1 only for equal texts. Each edit replaces the code points
    ``[old_start, old_end)`` with ``[new_start, new_end)``. Offsets assume a line feed is appended
    to each text.
    """

    def compare_batch(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_diff_trees, _iter_trees(old_trees), _iter_trees(new_trees))),
            _COMPARISON_TYPE,
        )

    return F.arrow_udf(compare_batch, from_arrow_type(_COMPARISON_TYPE))(old, new)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, fingerprint, tree)`` per row, including duplicates, without a shuffle."""
    trees = docs.select("doc_id", merkle_tree("text").alias("tree"))
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(doc_id, likeness, edits)`` for the rows of ``new`` whose text differs in ``old``.

    Both inputs come from :func:`fingerprint_documents` and should ideally be persisted. Null ids
    and ids present on only one side are dropped. If an id has several old versions, the one with
    the smallest fingerprint is used.
    """
    old_trees = (
        old.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("tree").alias("old"))
    )
    pairs = lookup_join(
        new.select("doc_id", "tree"), materialize(old_trees), ["doc_id"], "inner"
    )
    changed = pairs.where("old.root != tree.root")
    return changed.select("doc_id", compare_trees("old", "tree").alias("c")).select(
        "doc_id", "c.*"
    )


def _digest(level_tag: bytes, content: bytes) -> bytes:
    return hashlib.sha256(level_tag + content).digest()[:16]


def _build_parent_level(
    level_tag: bytes, children: Sequence[bytes], bounds: list[int]
) -> _Level:
    return [
        _digest(level_tag, b"".join(children[start:end]))
        for start, end in pairwise(bounds)
    ], bounds


def _split_sentences(paragraph: bytes) -> list[bytes]:
    for delimiter in _SENTENCE_ENDS:
        paragraph = paragraph.replace(delimiter, delimiter + b"\n")
    *sentences, last = paragraph.split(b"\n")
    return [*sentences, last + b"\n"]


def _build_tree(text: bytes) -> tuple[str, _Level, _Level, _Level]:
    lines = text.split(b"\n")
    sentences_by_line = list(map(_split_sentences, lines))
    leaves = [
        _digest(b"L", sentence)
        for sentences in sentences_by_line
        for sentence in sentences
    ]
    lengths = (
        len(sentence.decode(errors="replace"))
        for sentences in sentences_by_line
        for sentence in sentences
    )
    paragraphs = _build_parent_level(
        b"P", leaves, [0, *accumulate(map(len, sentences_by_line))]
    )
    section_breaks = [
        line_number
        for line_number, (line, digest) in enumerate(
            zip(lines[:-1], paragraphs[0]), start=1
        )
        if digest[0] % _PARAGRAPHS_PER_SECTION == 0 or not line.strip()
    ]
    sections = _build_parent_level(
        b"S", paragraphs[0], [0, *section_breaks, len(lines)]
    )
    root = _digest(b"R", b"".join(sections[0])).hex()
    return root, sections, paragraphs, (leaves, [0, *accumulate(lengths)])


def _iter_trees(trees: pa.StructArray) -> Iterator[tuple]:
    def iter_lists(field: pa.Array) -> Iterator[list]:
        values = iter(field.flatten().to_numpy(zero_copy_only=False).tolist())
        return (
            list(islice(values, size))
            for size in pc.list_value_length(field).to_numpy()
        )

    for start in range(0, len(trees), _TREE_BATCH_SIZE):
        roots, *levels = trees.slice(start, _TREE_BATCH_SIZE).flatten()
        yield from zip(
            roots.to_pylist(),
            *(zip(*map(iter_lists, level.flatten())) for level in levels),
        )


def _diff_trees(old: tuple, new: tuple) -> tuple[float, list[_DiffRange]]:
    (old_root, *old_levels), (new_root, *new_levels) = old, new
    if old_root == new_root:
        return 1.0, []
    diffs = [(0, len(old_levels[0][0]), 0, len(new_levels[0][0]))]
    for (old_digests, old_bounds), (new_digests, new_bounds) in zip(
        old_levels, new_levels
    ):
        diffs = [
            (old_bounds[i + a], old_bounds[i + b], new_bounds[j + c], new_bounds[j + d])
            for i, old_end, j, new_end in diffs
            for a, b, c, d in _diff_digests(
                old_digests[i:old_end], new_digests[j:new_end]
            )
        ]
    changed_chars = sum(b - a + d - c for a, b, c, d in diffs)
    return 1 - changed_chars / (old_bounds[-1] + new_bounds[-1]), diffs


def _diff_digests(old: Sequence[bytes], new: Sequence[bytes]) -> list[_DiffRange]:
    """Return the ranges outside a longest common subsequence of the digests.

    The n-th occurrence of a digest in ``old`` can only match its n-th occurrence in ``new``.
    """
    new_positions = defaultdict(deque)
    for j, digest in enumerate(new):
        new_positions[digest].append(j)
    # tails[n] is the earliest-ending subsequence of n matches: (new index, old index, predecessor).
    tails = [(-1, -1, None)]
    for i, digest in enumerate(old):
        if new_positions.get(digest):
            j = new_positions[digest].popleft()
            length = bisect.bisect_left(tails, j, key=lambda node: node[0])
            tails[length : length + 1] = [(j, i, tails[length - 1])]

    diffs, node, old_end, new_end = [], tails[-1], len(old), len(new)
    while node:
        j, i, node = node
        if (i + 1, j + 1) != (old_end, new_end):
            diffs.append((i + 1, old_end, j + 1, new_end))
        old_end, new_end = i, j
    return diffs[::-1]
