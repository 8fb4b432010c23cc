"""Exact average ranks of each column over the pairwise-complete rows of each of its pairs.

A column's ranks vary by pair because each paired column is missing in different rows. Ranking once
per pair would sort the table hundreds of times. Instead, each block locally counts its distinct
values for every paired column. Ranks are computed from those value counts and shuffled back to the
blocks. Paired columns that are present in the same rows share one count and one rank. Even a
heavily skewed value appears only once per block.

A column with too many values for one task is range partitioned. Values are shuffled as one packed,
sorted run per block and range, never as one row per value.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.operators.blocks import Block, Blocks, opened
from hectoscope.operators.joins import lookup_join
from hectoscope.operators.ranking import window_totals
from hectoscope.settings import parse_bytes, get_setting
from hectoscope.sizing import repartition_small_table
from hectoscope.sources.scratch import materialize

# One block's distinct values in range ``part`` of column ``id``. ``keys`` holds the packed values,
# ``counts`` their row counts per slot, and ``totals`` the sum of those counts per slot.
_RUN_SCHEMA = "block long, id long, part long, lane long, keys binary, counts binary, totals array<long>"
# A run's delta-encoded ranks per slot: ``first`` holds the initial ranks and ``steps`` the deltas.
_RANKS_SCHEMA = "block long, id long, part long, first binary, steps binary"
_GROUP_KEY = ("id", "part", "lane")

# Sampling only determines the range boundaries. Every value is still ranked exactly.
SAMPLES_PER_RANGE = 32

# Keep row groups small: Spark's reader buffers thousands of runs at once unless a row group ends.
_RUN_WRITE_OPTIONS = {"parquet.block.size": str(8 * 2**20)}

# Packed array header: item size and total uncompressed size, both in bytes.
_HEADER_FORMAT = "<BQ"

# For each column, maps a paired column to its slot: the row index in the count and rank matrices.
RankSlots = Sequence[Mapping[int, int]]


class _RangePartitioning(NamedTuple):
    """The inclusive upper bound of each range except the last, and the number of tasks per range."""

    ends: np.ndarray = np.empty(0, np.uint64)
    lanes: np.ndarray = np.ones(1, np.int64)


def assign_rank_slots(blocks: Blocks) -> RankSlots:
    """Assign slots to paired columns, sharing one when row counts prove they select the same rows."""
    pair_counts = {}
    for (pair_id, _), (n, _, _) in blocks.spans.items():
        a, b = blocks.pairs.indexes[pair_id]
        pair_counts[a, b] = pair_counts[b, a] = n
    n_present = blocks.n_present
    slots = [{} for _ in blocks.pairs.names]
    for a, b in sorted(pair_counts):
        reusable_slots = (
            slot
            for other, slot in slots[a].items()
            if pair_counts[a, b] == pair_counts[a, other] == n_present[a]
            or pair_counts.get((b, other)) == n_present[b] == n_present[other]
        )
        slots[a][b] = next(reusable_slots, len(set(slots[a].values())))
    return slots


def compute_block_ranks(blocks: Blocks, slots: RankSlots) -> DataFrame:
    """Compute the global ranks of the values in each ``block``, for lookup by :class:`BlockRanks`."""
    slot_columns = [
        list({slot: b for b, slot in slot_map.items()}.values()) for slot_map in slots
    ]
    max_group_bytes = parse_bytes(
        get_setting(blocks.table.sparkSession, "maxArrowGroupBytes")
    )
    max_values = max(max_group_bytes // (8 * max(map(len, slot_columns)) + 64), 16)
    partitionings = _partition_large_columns(blocks, max_values)

    def iter_run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in opened(batches):
            runs = [
                run
                for column, paired_columns in enumerate(slot_columns)
                if paired_columns
                for run in _iter_sorted_runs(
                    block,
                    column,
                    paired_columns,
                    partitionings.get(column, _RangePartitioning()),
                )
            ]
            if runs:
                yield pa.RecordBatch.from_pylist(runs)

    runs = blocks.table.mapInArrow(iter_run_batches, _RUN_SCHEMA)
    if partitionings:
        runs = materialize(runs, **_RUN_WRITE_OPTIONS)
        runs = lookup_join(runs, materialize(_compute_base_ranks(runs)), ["id", "part"])
    return (
        repartition_small_table(runs.drop("totals"), *_GROUP_KEY)
        .groupBy(*_GROUP_KEY)
        .applyInArrow(_rank_within_range, _RANKS_SCHEMA)
    )


class BlockRanks:
    """Executor-side lookup of the ranks of one block's values, centred on 0 and doubled."""

    def __init__(self, rank_table: pa.Table, slots: RankSlots):
        self._ranks, self._slots = {}, slots
        rank_table = rank_table.sort_by([("id", "ascending"), ("part", "ascending")])
        column_slices = np.unique(
            rank_table["id"].to_numpy(), return_index=True, return_counts=True
        )
        for column, start, length in zip(*column_slices):
            runs = []
            for run in (
                rank_table.slice(start, length).select(["first", "steps"]).to_pylist()
            ):
                first_ranks = np.frombuffer(run["first"], np.int64)[:, None]
                deltas = _unpack_integers(run["steps"]).reshape(len(first_ranks), -1)
                runs.append(first_ranks + deltas.cumsum(axis=1, dtype=np.int64))
            min_dtype = np.min_scalar_type(min(runs[0].min(), -1 - runs[-1].max()))
            self._ranks[column] = np.concatenate(runs, axis=1, dtype=min_dtype)

    def of(self, column: int, paired_column: int) -> np.ndarray:
        """Return the rank of each distinct value of ``column`` in its pair with ``paired_column``."""
        return self._ranks[column][self._slots[column][paired_column]]


def _partition_large_columns(
    blocks: Blocks, max_values: int
) -> dict[int, _RangePartitioning]:
    """Split each column with over ``max_values`` value-count entries into ranges of about that size."""
    large_columns = [
        column for column, n in enumerate(blocks.n_listed) if n > max_values
    ]
    if not large_columns:
        return {}
    step = max(max_values // SAMPLES_PER_RANGE, 1)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in opened(batches):
            offsets = np.random.default_rng(block.number).integers(
                step, size=len(large_columns)
            )
            keys = [
                _to_sort_keys(block.levels[i][offset::step])
                for i, offset in zip(large_columns, offsets)
            ]
            column_ids = np.repeat(large_columns, list(map(len, keys)))
            yield pa.record_batch(
                {"id": column_ids, "key": np.concatenate(keys).view(np.int64)}
            )

    sampled = blocks.table.mapInArrow(sample_keys, "id long, key long").toArrow()
    column_ids = sampled["id"].to_numpy()
    keys = sampled["key"].to_numpy().view(np.uint64)
    stride = max_values // step
    return {
        i: _build_range_partitioning(
            np.sort(keys[column_ids == i])[stride - 1 :: stride]
        )
        for i in large_columns
    }


def _build_range_partitioning(split_points: np.ndarray) -> _RangePartitioning:
    """Build ranges from split points, giving each repeated (hot) key its own salted range."""
    split_points, counts = np.unique(split_points, return_counts=True)
    upper_bounds = np.union1d(
        split_points, split_points[(counts > 1) & (split_points > 0)] - np.uint64(1)
    )
    salt_counts = np.ones(len(upper_bounds) + 1, np.int64)
    salt_counts[np.searchsorted(upper_bounds, split_points)] = counts
    return _RangePartitioning(upper_bounds, salt_counts)


def _iter_sorted_runs(
    block: Block,
    column: int,
    paired_columns: Sequence[int],
    partitioning: _RangePartitioning,
) -> Iterator[dict]:
    keys = _to_sort_keys(block.levels[column])
    counts = np.array(
        [block.counts(column, paired_column) for paired_column in paired_columns]
    )
    offsets = np.r_[0, np.searchsorted(keys, partitioning.ends, "right"), len(keys)]
    salts = np.random.default_rng(block.number).integers(partitioning.lanes)
    for range_id in np.flatnonzero(np.diff(offsets)):
        run_slice = slice(offsets[range_id], offsets[range_id + 1])
        yield {
            "block": block.number,
            "id": column,
            "part": range_id,
            "lane": salts[range_id],
            "keys": _pack_integers(keys[run_slice]),
            "counts": _pack_integers(counts[:, run_slice]),
            "totals": counts[:, run_slice].sum(axis=1),
        }


def _compute_base_ranks(runs: DataFrame) -> DataFrame:
    """Compute each range's ``base`` ranks: the ranks its values would have if they were all tied."""
    slot_counts = runs.selectExpr("id", "part", "posexplode(totals) AS (slot, n)")
    totals = slot_counts.groupBy("id", "part", "slot").agg(F.sum("n").alias("n"))
    # Each window partition has only one row per range.
    running_totals = window_totals(totals, ["id", "slot"], ["part"], ["n"])
    ranks_sql = "collect_list(struct(slot, 2 * n_before + n - n_total AS rank))"
    return running_totals.groupBy("id", "part").agg(
        F.expr(f"sort_array({ranks_sql}).rank AS base")
    )


def _rank_within_range(runs: pa.Table) -> pa.Table:
    """Rank the values in one range by adding their centred local ranks to the range's base ranks."""
    keys = list(map(_unpack_integers, runs["keys"].to_pylist()))
    counts = map(_unpack_integers, runs["counts"].to_pylist())
    counts = np.hstack(
        [
            run_counts.reshape(-1, len(run_keys))
            for run_counts, run_keys in zip(counts, keys)
        ]
    )
    _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.array(
        [np.bincount(inverse, slot_counts) for slot_counts in counts], np.int64
    )
    ranks = 2 * totals.cumsum(axis=1) - totals - totals.sum(axis=1, keepdims=True)
    if "base" in runs.column_names:
        ranks += np.array(runs["base"][0].as_py())[:, None]
    first_ranks, deltas = [], []
    for indexes in np.split(inverse, np.cumsum(list(map(len, keys)))[:-1]):
        run_ranks = ranks.take(indexes, axis=1)
        first_ranks.append(run_ranks[:, 0].tobytes())
        deltas.append(_pack_integers(np.diff(run_ranks, prepend=run_ranks[:, :1])))
    id_columns = {name: runs[name] for name in ("block", "id", "part")}
    return pa.table(id_columns | {"first": first_ranks, "steps": deltas})


def _to_sort_keys(values: np.ndarray) -> np.ndarray:
    """Encode values as order-preserving uint64 keys, so integers and doubles share one key type."""
    if values.dtype != np.int64:
        magnitude = np.abs(values).view(np.int64)
        values = np.where(values < 0, -magnitude, magnitude)
    return values.view(np.uint64) ^ np.uint64(2**63)


def _pack_integers(values: np.ndarray) -> bytes:
    """Downcast non-negative integers to the smallest dtype that fits, then compress them."""
    downcast = values.astype(np.min_scalar_type(values.max()))
    payload = pa.compress(downcast.tobytes(), "zstd", asbytes=True)
    return struct.pack(_HEADER_FORMAT, downcast.itemsize, downcast.nbytes) + payload


def _unpack_integers(packed: bytes) -> np.ndarray:
    itemsize, nbytes = struct.unpack_from(_HEADER_FORMAT, packed)
    payload = packed[struct.calcsize(_HEADER_FORMAT) :]
    return np.frombuffer(pa.decompress(payload, nbytes, "zstd"), f"u{itemsize}")
