"""Exact near-duplicate detection for embeddings using a subspace pigeonhole join.

Two unit vectors with cosine similarity of at least ``t`` have a squared distance of at most
``2 - 2t``. The coordinates are split into blocks, each with a proportional share of that bound. By
the pigeonhole principle, a matching pair appears in the range join of at least one block. A random
rotation is applied first to balance variance across blocks, so each prunes most non-matching pairs.

Each block's range join is an equi-join on grid cells followed by a sorted sweep within each cell. A
grid replicates every vector for every block, and a large distance bound yields few cells. When the
grid is not worth that cost, vectors are shuffled once for all blocks, which are swept sequentially.

Candidates are verified in the task that generates them, by the first matching block. Tasks emit
only link counts and a spanning forest, so dense clusters are never materialized as pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hectoscope.llm.arrays import list_array
from hectoscope.llm.components import UnionFind, with_component_min_rank
from hectoscope.llm.tiles import replicate_to_tiles
from hectoscope.operators.joins import join_summary, lookup_join
from hectoscope.sources.scratch import materialize

# Rotated coordinates are quantized to multiples of 1 / _QUANTIZATION_SCALE. Their dot products are
# then exact in double precision, so all tasks agree on which block matches a pair first.
_QUANTIZATION_SCALE = 2**20
_BITS_PER_GRID_AXIS = 21
_MAX_GRID_AXES = 3
_SWEEP_ROWS = 128
_ALL_BLOCKS = -1

_VALID_VECTOR_SQL = """
    label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
"""


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    block_dims: int = 8,
    cell_rows: int = 8192,
    seed: int = 0,
    grid_axes: int | None = None,
) -> DataFrame:
    """Link vectors with the same ``label`` and a cosine similarity of at least ``threshold``.

    Takes ``(vec_id, embedding, label)`` and ignores other columns. Returns one row per input row:
    ``vec_id``, ``n_links`` (the number of other rows directly linked), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether that is its own id). Similarity is
    computed in double precision and no link is missed; ``block_dims``, ``cell_rows``, ``seed`` and
    ``grid_axes`` affect only performance. By default each label uses the grid, if any, that is
    expected to shuffle the fewest vectors.

    A vector has no links if its label is null, or if it is null, empty, zero or has a null or
    non-finite component. Vectors of different lengths are not compared. Duplicate rows link to each
    other. A row with a null id links as usual, but never identifies a component and is never kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    if grid_axes not in (None, *range(_MAX_GRID_AXES + 1)):
        raise ValueError(f"a grid has 0 to {_MAX_GRID_AXES} axes, not {grid_axes}")
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), "label", "embedding").alias(salt) for salt in "ab")
    )
    is_valid = F.expr(f"nvl({_VALID_VECTOR_SQL}, false)")
    valid_rows = vectors.filter(is_valid).select(
        "vec_id", "label", "embedding", digest.alias("digest")
    )
    distinct = valid_rows.groupBy("digest", "label", "embedding").agg(
        F.count("*").alias("copies")
    )
    distinct = materialize(
        distinct.withColumns(
            {"dims": F.size("embedding"), "node": F.monotonically_increasing_id()}
        )
    )

    subspaces = _Subspaces(threshold, block_dims, seed)
    best_axes = choose_grid_axes(
        F.col("count"), F.col("dims"), threshold, block_dims, cell_rows
    )
    axes = best_axes if grid_axes is None else F.lit(grid_axes)
    grids = (
        distinct.groupBy("label", "dims")
        .count()
        .select("label", "dims", axes.alias("axes"))
    )
    edges = materialize(_range_joins(distinct, grids, subspaces, cell_rows))
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = distinct.join(link_counts, "node", "left").selectExpr(
        "digest", "node", "nvl(n_links, 0) + copies - 1 AS n_links"
    )
    members = lookup_join(
        valid_rows.select("vec_id", "digest"), nodes, ["digest"]
    ).drop("digest")
    components = with_component_min_rank(members, edges, "vec_id").select(
        "vec_id", "n_links", "first"
    )
    invalid_rows = vectors.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS first"
    )
    return components.unionByName(invalid_rows).selectExpr(
        "vec_id",
        "n_links",
        "bigint(first) AS component_id",
        "nvl(vec_id = first, false) AS kept",
    )


def choose_grid_axes(
    n_vectors: Column, dims: Column, threshold: float, block_dims: int, cell_rows: int
) -> Column:
    """Return the axis count (0 for no grid) that minimizes replication of evenly spread vectors."""
    # Two normally distributed coordinates share a cell of width w with a probability of about
    # w / (2 * sqrt(pi) * stddev).
    cells_per_axis = math.sqrt(
        4 * math.pi / (max(2 - 2 * threshold, 1 / _QUANTIZATION_SCALE) * block_dims)
    )
    replication_factors = [F.ceil(n_vectors / cell_rows)]
    for n_axes in range(1, min(_MAX_GRID_AXES, block_dims) + 1):
        cells_per_vector = (3**n_axes + 1) // 2
        n_parts = F.ceil(
            n_vectors * (cells_per_vector / cells_per_axis**n_axes / cell_rows)
        )
        replication_factors.append(
            F.ceil(dims / block_dims) * cells_per_vector * n_parts
        )
    return (
        F.array_position(F.array(*replication_factors), F.least(*replication_factors))
        - 1
    ).cast("int")


def _range_joins(
    distinct: DataFrame, grids: DataFrame, subspaces: _Subspaces, cell_rows: int
) -> DataFrame:
    """Return ``(node, other, n_links)``: each linked node, its root and its link count per tile."""
    assign_cells = F.arrow_udf(
        subspaces.places, "array<struct<block int, cell long, home boolean>>"
    )
    passthrough_cols = ["label", "dims", "node", "copies", "embedding"]
    assigned = join_summary(distinct, grids, ["label", "dims"])
    assigned = materialize(
        assigned.select(
            *passthrough_cols, assign_cells("embedding", "axes").alias("places")
        )
    )

    cell_key = ["label", "dims", "block", "cell"]
    exploded = assigned.select(*passthrough_cols, F.inline("places"))
    tiles = replicate_to_tiles(
        exploded, exploded.groupBy(*cell_key).count(), cell_key, cell_rows
    ).groupBy(*cell_key, "tile")
    return tiles.applyInArrow(
        lambda tile: subspaces.links(tile), "node long, other long, n_links long"
    )


@dataclass(frozen=True)
class _Subspaces:
    """Random rotation, coordinate blocks and per-block distance bounds for any vector length."""

    threshold: float
    block_dims: int
    seed: int
    _rotations: dict[int, np.ndarray] = field(default_factory=dict)

    def places(self, embeddings: pa.Array, axes: pa.Array) -> pa.Array:
        """Assign each vector, per block, to its home cell and later neighbouring cells in range."""
        shapes = np.stack(
            [pc.list_value_length(embeddings).to_numpy(), axes.to_numpy()], axis=1
        )
        assignments = [np.empty((4, 0), np.int64)]
        for dims, n_axes in np.unique(shapes, axis=0).tolist():
            rows = np.flatnonzero((shapes == (dims, n_axes)).all(axis=1))
            if not n_axes:
                assignments.append(
                    np.stack(np.broadcast_arrays(rows, _ALL_BLOCKS, 0, True))
                )
                continue
            rotated = self._rotated(_to_scaled_matrix(embeddings.take(rows)))
            for block_id, (block, max_sq_dist) in enumerate(self._blocks(dims)):
                for in_range, cell, is_home in _assign_grid_cells(
                    rotated[:, block][:, :n_axes], max_sq_dist
                ):
                    assignments.append(
                        np.stack(
                            np.broadcast_arrays(rows[in_range], block_id, cell, is_home)
                        )
                    )
        assignments = np.hstack(assignments)
        row, block, cell, is_home = assignments[
            :, np.argsort(assignments[0], kind="stable")
        ]
        fields = {
            "block": block.astype(np.int32),
            "cell": cell,
            "home": is_home.astype(bool),
        }
        sizes = np.bincount(row, minlength=len(embeddings))
        return list_array(sizes, pa.record_batch(fields).to_struct_array())

    def links(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs by cosine similarity and return roots and link counts."""
        vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
        rotated = self._rotated(vectors)
        sq_norms = np.square(vectors).sum(axis=1)
        node, copies, is_home, part = (
            tile[c].to_numpy() for c in ("node", "copies", "home", "part")
        )
        block, (low, high) = tile["block"][0].as_py(), divmod(
            tile["tile"][0].as_py(), 2**32
        )

        forest = UnionFind()
        n_links = np.zeros(len(tile), np.int64)
        for left_part, right_part in {(low, high), (high, low)}:
            left = np.flatnonzero(is_home & (part == left_part))
            # If both rows are in their home cell, the one in the lower part goes on the left.
            right = np.flatnonzero(
                (part == right_part) & (~is_home | (left_part <= right_part))
            )
            for a, b, pair_mask in self._candidates(rotated, left, right, block):
                cosines = (
                    vectors[a]
                    @ vectors[b].T
                    / np.sqrt(np.outer(sq_norms[a], sq_norms[b]))
                )
                a, b, pair_mask = _drop_unmatched(
                    a, b, pair_mask & (cosines >= self.threshold)
                )
                if pair_mask.size:
                    adjacency = pair_mask.astype(np.float64)
                    n_links[a] += (adjacency @ copies[b]).astype(np.int64)
                    n_links[b] += (copies[a] @ adjacency).astype(np.int64)
                    # Union each right row with one left match, then left rows that share a match.
                    forest.add(a[pair_mask.argmax(axis=0)], b)
                    forest.add(*a[np.array(np.nonzero(adjacency @ adjacency.T))])
        linked, roots = forest.roots()
        return pa.table(
            {"node": node[linked], "other": node[roots], "n_links": n_links[linked]}
        )

    def _candidates(
        self, rotated: np.ndarray, left: np.ndarray, right: np.ndarray, block: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of pairs that are in range for a block but not for any earlier block."""
        blocks = self._blocks(rotated.shape[1])
        for block_id in range(len(blocks)) if block == _ALL_BLOCKS else [block]:
            block_slice, max_sq_dist = blocks[block_id]
            for a, b, pair_mask in _sweep_range_join(
                rotated[:, block_slice], left, right, max_sq_dist
            ):
                for prev_slice, prev_max_sq_dist in blocks[:block_id]:
                    pair_mask &= ~_within_distance(
                        rotated[a, prev_slice], rotated[b, prev_slice], prev_max_sq_dist
                    )
                    a, b, pair_mask = _drop_unmatched(a, b, pair_mask)
                yield a, b, pair_mask

    def _blocks(self, dims: int) -> list[tuple[slice, int]]:
        # Quantizing the vectors and the rotation changes a distance by less than 4 * dims units.
        radius = math.sqrt(2 - 2 * self.threshold) * _QUANTIZATION_SCALE + 4 * dims
        n_blocks = math.ceil(dims / self.block_dims)
        bounds = itertools.pairwise(dims * i // n_blocks for i in range(n_blocks + 1))
        return [
            (slice(start, end), math.ceil(radius**2 * (end - start) / dims))
            for start, end in bounds
        ]

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        dims = vectors.shape[1]
        if dims not in self._rotations:
            gaussian = np.random.RandomState(self.seed).standard_normal((dims, dims))
            self._rotations[dims] = np.rint(
                np.linalg.qr(gaussian).Q * _QUANTIZATION_SCALE
            )
        normalized = vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))
        return np.rint(
            np.rint(normalized * _QUANTIZATION_SCALE)
            @ self._rotations[dims]
            / _QUANTIZATION_SCALE
        )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squaring cannot overflow."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _assign_grid_cells(
    points: np.ndarray, max_sq_dist: int
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield a point mask, cell ids and a home flag for each offset to the same or a later cell.

    A point's home cell is the cell containing it. Two points within ``max_sq_dist`` are compared
    exactly once, in the lexicographically later of their home cells.
    """
    width = math.ceil(math.sqrt(max_sq_dist))
    n_axes = points.shape[1]
    home_cells, local_coords = np.divmod(
        points.astype(np.int64) + _QUANTIZATION_SCALE, width
    )
    strides = 1 << _BITS_PER_GRID_AXIS * np.arange(n_axes)
    offsets = np.array(list(itertools.product((-1, 0, 1), repeat=n_axes)), np.int64)
    for offset in offsets[len(offsets) // 2 :]:
        axis_distances = np.where(
            offset > 0, width - local_coords, local_coords
        ) * np.abs(offset)
        in_range = np.square(axis_distances).sum(axis=1) <= max_sq_dist
        yield in_range, (home_cells[in_range] + offset) @ strides, not offset.any()


def _sweep_range_join(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, max_sq_dist: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Range-join two sets of rows, yielding batches of left rows, right rows and an in-range mask.

    Two rows that are in both sets are paired only once, and self-pairs are excluded.
    """
    coords = points[:, -1]
    radius = math.ceil(math.sqrt(max_sq_dist))
    left = left[np.argsort(coords[left])]
    right = right[np.argsort(coords[right])]
    right_coords = coords[right]
    rank = np.full(len(points), len(left))
    rank[left] = np.arange(len(left))
    for start in range(0, len(left), _SWEEP_ROWS):
        batch = left[start : start + _SWEEP_ROWS]
        lo, hi = np.searchsorted(
            right_coords, [coords[batch[0]] - radius, coords[batch[-1]] + radius + 1]
        )
        window = right[lo:hi][rank[right[lo:hi]] > start]
        pair_mask = _within_distance(points[batch], points[window], max_sq_dist) & (
            rank[batch, None] < rank[window]
        )
        yield _drop_unmatched(batch, window, pair_mask)


def _drop_unmatched(
    a: np.ndarray, b: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop unmatched entries from ``a`` and ``b``, along with their mask rows and columns."""
    rows = pair_mask.any(axis=1)
    columns = pair_mask.any(axis=0)
    return a[rows], b[columns], pair_mask[rows].compress(columns, axis=1)


def _within_distance(a: np.ndarray, b: np.ndarray, max_sq_dist: int) -> np.ndarray:
    """Return a mask of the row pairs of ``a`` and ``b`` within squared distance ``max_sq_dist``."""
    scores = np.c_[a, np.ones(len(a))] @ np.c_[2 * b, -np.square(b).sum(axis=1)].T
    return scores >= np.square(a).sum(axis=1, keepdims=True) - max_sq_dist
