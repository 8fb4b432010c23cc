"""Pearson and exact Spearman correlations, computed over the rows where both values are finite."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import to_ddl
from hectoscope.functions.frames import literal_frame
from hectoscope.operators.blocks import Block, Blocks, opened
from hectoscope.operators.pair_ranks import (
    BlockRanks,
    compute_block_ranks,
    assign_rank_slots,
)
from hectoscope.operators.pairs import (
    ColumnPairs,
    Pair,
    to_arrow_table,
    numeric_pairs,
    aggregate_chunks,
    iter_pairwise_complete_rows,
    extract_values_and_mask,
)
from hectoscope.operators.sketches import MERGE_BUCKET_EXPR
from hectoscope.sizing import repartition_small_table

# Partial moments of a column pair: row count, means, and sums of mean-centred products.
_PRODUCT_COLUMNS = ("xx", "yy", "xy")
_MOMENT_COLUMNS = {"pair": "bigint", "n": "bigint"} | dict.fromkeys(
    ["x", "y", *_PRODUCT_COLUMNS], "double"
)
_RANK_PRODUCT_COLUMNS = dict.fromkeys(["rank_xx", "rank_yy", "rank_xy"], "double")


def linear_correlations(
    df: DataFrame, pairs: Sequence[Pair] | None = None
) -> DataFrame:
    """Compute ``n`` and ``pearson`` for ``pairs`` (default: all numeric pairs) in one pass."""
    column_pairs = ColumnPairs(numeric_pairs(df) if pairs is None else pairs)
    indexes = column_pairs.indexes

    def compute_chunk_moments(chunk: pa.Table) -> Iterator[tuple]:
        values, valid_mask = extract_values_and_mask(chunk.columns)
        for pair_id, a, b, rows in iter_pairwise_complete_rows(valid_mask, indexes):
            yield pair_id, *_compute_moments(values[a][rows], values[b][rows])

    moments = _merge_moments(
        aggregate_chunks(
            column_pairs.finite_values(df), compute_chunk_moments, _MOMENT_COLUMNS
        )
    )
    return column_pairs.complete(
        moments.selectExpr("pair", "n", _correlation_sql("", "pearson")), ["n"]
    )


def correlations(df: DataFrame, pairs: Sequence[Pair] | None = None) -> DataFrame:
    """Compute ``n``, ``pearson`` and ``spearman`` for ``pairs`` (default: all numeric pairs).

    Ties get their average rank. A correlation is null if there are fewer than two rows or either
    column is constant. ``df`` is scanned once.
    """
    column_pairs = ColumnPairs(numeric_pairs(df) if pairs is None else pairs)
    return block_correlations(Blocks.store(df, column_pairs))


def block_correlations(blocks: Blocks) -> DataFrame:
    """Compute :func:`correlations` for column pairs already stored as ``blocks``."""
    indexes = blocks.pairs.indexes
    slots = assign_rank_slots(blocks)
    schema = _MOMENT_COLUMNS | _RANK_PRODUCT_COLUMNS

    def compute_block_moments(block_table: pa.Table, rank_table: pa.Table) -> pa.Table:
        (block,) = opened([block_table])
        ranks = BlockRanks(rank_table, slots)
        moment_rows = []
        for pair_id, (a, b) in enumerate(indexes):
            if x := _compute_paired_column_stats(block, ranks, a, b):
                y = _compute_paired_column_stats(block, ranks, b, a)
                value_products = x.squares, y.squares, x.centred @ y.centred
                rank_products = x.rank_squares, y.rank_squares, x.ranks @ y.ranks
                moment_rows.append(
                    (pair_id, x.n, x.mean, y.mean, *value_products, *rank_products)
                )
        return to_arrow_table(moment_rows, schema)

    partial_moments = literal_frame(blocks.table.sparkSession, [], **schema)
    if blocks.spans:
        grouped_ranks = compute_block_ranks(blocks, slots).groupBy("block")
        cogrouped = (
            repartition_small_table(blocks.table, "block")
            .groupBy("block")
            .cogroup(grouped_ranks)
        )
        partial_moments = cogrouped.applyInArrow(compute_block_moments, to_ddl(schema))
    coefficients = _correlation_sql("", "pearson"), _correlation_sql(
        "rank_", "spearman"
    )
    return blocks.pairs.complete(
        _merge_moments(partial_moments).selectExpr("pair", "n", *coefficients), ["n"]
    )


class _PairedColumnStats(NamedTuple):
    """Statistics for one column of a pair over the ``n`` pairwise-complete rows of a block.

    ``centred`` and ``ranks`` cover all rows and are 0 where the column is missing, so only
    pairwise-complete rows contribute to a dot product with the paired column.
    """

    n: int
    mean: float
    squares: float
    rank_squares: float
    centred: np.ndarray
    ranks: np.ndarray


def _compute_paired_column_stats(
    block: Block, ranks: BlockRanks, column: int, paired_column: int
) -> _PairedColumnStats | None:
    counts = block.counts(column, paired_column)
    levels = block.levels[column]
    if not (n := int(counts.sum())):
        return None
    observed_mask = counts > 0
    weights = counts.astype(np.float64)
    code_lookups = np.zeros((2, len(levels) + 1))
    centred, level_ranks = code_lookups[:, :-1]
    # Shift by an observed value so that a constant column has products of exactly 0.
    origin = float(levels[observed_mask.argmax()])
    np.subtract(np.where(observed_mask, levels, origin), origin, out=centred)
    shift = weights @ centred / n
    centred -= shift
    level_ranks[:] = ranks.of(column, paired_column)
    sums_of_squares = (weights * vector @ vector for vector in (centred, level_ranks))
    decoded = (lookup.take(block.codes[column], mode="clip") for lookup in code_lookups)
    return _PairedColumnStats(n, origin + shift, *sums_of_squares, *decoded)


def _dot_products(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    return x @ x, y @ y, x @ y


def _compute_moments(x: np.ndarray, y: np.ndarray) -> tuple:
    # Shift by an observed value so that a constant column has products of exactly 0.
    dx, dy = x - float(x[0]), y - float(y[0])
    shift_x, shift_y = dx.mean(), dy.mean()
    return (
        x.size,
        x[0] + shift_x,
        y[0] + shift_y,
        *_dot_products(dx - shift_x, dy - shift_y),
    )


def _merge_moments(partial_moments: DataFrame) -> DataFrame:
    """Merge each pair's partial moments, first within buckets (``lane``) and then across them."""
    means = [f"min({v}) + sum(n * d{v}) / sum(n) AS {v}" for v in "xy"]
    products = [
        f"sum({u}{v} + n * d{u} * d{v}) - sum(n * d{u}) * sum(n * d{v}) / sum(n) AS {u}{v}"
        for u, v in _PRODUCT_COLUMNS
    ]
    sums = [
        f"sum({name}) AS {name}"
        for name in ["n", *_RANK_PRODUCT_COLUMNS]
        if name in partial_moments.columns
    ]
    merged = partial_moments.selectExpr("*", MERGE_BUCKET_EXPR)
    for keys in (["pair", "lane"], ["pair"]):
        shifts = (
            f"{v} - min({v}) OVER (PARTITION BY {', '.join(keys)}) AS d{v}"
            for v in "xy"
        )
        merged = merged.selectExpr("*", *shifts).groupBy(*keys)
        merged = merged.agg(*map(F.expr, [*means, *products, *sums]))
    return merged


def _correlation_sql(prefix: str, alias: str) -> str:
    return f"try_divide({prefix}xy, sqrt({prefix}xx) * sqrt({prefix}yy)) AS {alias}"
