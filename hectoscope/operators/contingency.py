"""Contingency tables for column pairs: binned interactions and Cramer's V."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import to_ddl
from hectoscope.functions.frames import literal_frame
from hectoscope.operators.blocks import (
    Block,
    Blocks,
    encode_as_numeric,
    encoded,
    opened,
)
from hectoscope.operators.pairs import ColumnPairs, Pair

GRID_BINS = 10
MAX_CATEGORIES = 100

_CELL_COLUMNS = dict.fromkeys(["pair", "x", "y", "n"], "bigint")


def interactions(
    df: DataFrame, pairs: Sequence[Pair], bins: int = GRID_BINS
) -> DataFrame:
    """Compute a 2D histogram per column pair: the count ``n`` of each non-empty ``(bin_x, bin_y)``.

    Each pair uses only the rows where both values are finite, and its bin ranges come from those
    rows. A constant column is assigned to the middle bin. ``df`` is scanned once.
    """
    return block_interactions(Blocks.store(df, ColumnPairs(pairs)), bins)


def block_interactions(blocks: Blocks, bins: int = GRID_BINS) -> DataFrame:
    """Compute :func:`interactions` for the column pairs materialized in ``blocks``."""
    indexes = blocks.pairs.indexes
    spans = blocks.spans

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = np.zeros((len(indexes), bins, bins), np.int64)
        bin_ids = np.arange(bins)
        for block in opened(batches):
            # Cache the binning, since a column has the same min and max in most of its pairs.
            bin_column = cache(partial(_bin_block_column, block, bins))
            for pair, columns in enumerate(indexes):
                if (pair, columns[0]) in spans:
                    x, y = (
                        bin_column(column, *spans[pair, column][1:])
                        for column in columns
                    )
                    histograms[pair] += _crosstab(x, y, bins, bins)
        yield _non_empty_cells(
            (bin_ids, bin_ids, histogram) for histogram in histograms
        )

    counts_df = _sum_cell_counts(
        blocks.table.mapInArrow(count_cells, to_ddl(_CELL_COLUMNS))
    )
    labeled_df = counts_df.join(blocks.pairs.labels(counts_df.sparkSession), "pair")
    return labeled_df.selectExpr(
        "col_a", "col_b", "int(x) AS bin_x", "int(y) AS bin_y", "n"
    )


def get_categorical_columns(distinct_counts: Mapping[str, int]) -> list[str]:
    """Return the text columns whose distinct count is at most ``MAX_CATEGORIES``."""
    return [name for name, count in distinct_counts.items() if count <= MAX_CATEGORIES]


def associations(
    df: DataFrame,
    categorical_cols: Sequence[str],
    ranges: Mapping[str, tuple[float | None, float | None]],
    bins: int = GRID_BINS,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Compute Cramer's V of each categorical column with every other categorical or numeric column.

    ``ranges`` gives the finite min and max of the numeric columns, which are discretized into
    ``bins`` levels. Each pair uses the rows where both columns have a level; V is null if either
    has fewer than two levels in those rows. If given, ``blocks`` must contain all of these columns
    and is read instead of ``df``.
    """
    column_pairs = ColumnPairs(
        (a, b) for a in categorical_cols for b in [*categorical_cols, *ranges] if a != b
    )
    names, read_blocks = (
        (blocks.names, opened) if blocks else (column_pairs.names, encoded)
    )
    pairs = column_pairs.pairs
    col_indexes = {name: names.index(name) for name in column_pairs.names}

    def iter_crosstabs(block: Block) -> Iterator[tuple]:
        levels, codes = {}, {}
        for name, i in col_indexes.items():
            if name in ranges:
                levels[name], codes[name] = np.arange(bins), _bin_block_column(
                    block, bins, i, *ranges[name]
                )
            else:
                levels[name], codes[name] = block.levels[i], block.codes[i]
        for a, b in pairs:
            x, y = levels[a], levels[b]
            yield x, y, _crosstab(codes[a], codes[b], len(x), len(y))

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _non_empty_cells(iter_crosstabs(block)) for block in read_blocks(batches)
        )

    cells_df = literal_frame(df.sparkSession, [], **_CELL_COLUMNS)
    if pairs:
        source_df = (
            blocks.table
            if blocks
            else encode_as_numeric(df, names, set(names) - set(ranges))
        )
        cells_df = source_df.mapInArrow(count_cells, to_ddl(_CELL_COLUMNS))
    observed_df = _sum_cell_counts(cells_df)
    return column_pairs.complete(_cramers_v(observed_df), ["n", "levels_a", "levels_b"])


def _bin_values(values: np.ndarray, low: float, high: float, bins: int) -> np.ndarray:
    if low == high:
        return np.full(values.size, bins // 2)
    return (
        np.fmin(bins - 1, (values - low) * bins / (high - low)).clip(0).astype(np.int64)
    )


def _bin_block_column(
    block: Block, bins: int, column: int, low: float, high: float
) -> np.ndarray:
    """Return each row's bin index, or ``bins`` for rows without a finite value."""
    levels = block.levels[column]
    clipped = levels if low == high else levels.astype(np.float64).clip(low, high)
    bin_by_code = np.r_[_bin_values(clipped, low, high, bins), bins].astype(
        np.min_scalar_type(bins)
    )
    return bin_by_code.take(block.codes[column])


def _crosstab(x: np.ndarray, y: np.ndarray, height: int, width: int) -> np.ndarray:
    """Cross-tabulate two code arrays, excluding the missing value codes ``height`` and ``width``."""
    n_cells = (height + 1) * (width + 1)
    dtype = np.min_scalar_type(n_cells)
    counts = np.bincount(
        x.astype(dtype) * (width + 1) + y.astype(dtype), minlength=n_cells
    )
    return counts.reshape(height + 1, width + 1)[:-1, :-1]


def _non_empty_cells(
    crosstabs: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Flatten each pair's ``(levels_x, levels_y, counts)`` into one row per non-empty cell."""
    cells = [np.empty((len(_CELL_COLUMNS), 0), np.int64)]
    for pair, (levels_x, levels_y, counts) in enumerate(crosstabs):
        x, y = counts.nonzero()
        cells.append([np.full(len(x), pair), levels_x[x], levels_y[y], counts[x, y]])
    return pa.record_batch(dict(zip(_CELL_COLUMNS, np.hstack(cells))))


def _sum_cell_counts(cells_df: DataFrame) -> DataFrame:
    return cells_df.groupBy("pair", "x", "y").agg(F.sum("n").alias("n"))


def _cramers_v(observed_df: DataFrame) -> DataFrame:
    # A pair has at most MAX_CATEGORIES squared cells, so its table fits in a single partition.
    cells_df = observed_df.repartition("pair").selectExpr(
        "*",
        "double(sum(n) OVER (PARTITION BY pair)) AS total",
        """double(sum(n) OVER (PARTITION BY pair, x)) * sum(n) OVER (PARTITION BY pair, y)
           AS margins""",
    )
    pair_stats_df = cells_df.groupBy("pair").agg(
        F.expr("sum(n) AS n"),
        F.expr("bigint(size(collect_set(x))) AS levels_a"),
        F.expr("bigint(size(collect_set(y))) AS levels_b"),
        F.expr("sum(pow(n - margins / total, 2) / (margins / total)) AS from_filled"),
        # An empty cell adds its expected count to chi-squared, and expected counts sum to the total.
        F.expr(
            "greatest(0D, max(total * total) - sum(margins)) / max(total) AS from_empty"
        ),
    )
    chi_squared = "from_filled + from_empty"
    min_dof = "least(levels_a, levels_b) - 1"
    return pair_stats_df.selectExpr(
        "* EXCEPT (from_filled, from_empty)",
        f"sqrt(try_divide({chi_squared}, n * ({min_dof}))) AS cramers_v",
    )
