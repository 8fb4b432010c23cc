"""Single-pass statistics for many column pairs.

A table with 35 numeric columns has 595 pairs. As SQL aggregates they would exceed code generation
limits and cost ten times as much, so each task computes partial aggregates per pair with NumPy, and
Spark merges them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.columns import get_columns_by_family, to_ddl, numeric_columns
from hectoscope.functions.frames import literal_frame
from hectoscope.functions.numeric import finite

Pair = tuple[str, str]

# Number of Arrow batches a task aggregates at a time: 50,000 rows at Spark's default batch size.
BATCHES_PER_CHUNK = 5


def numeric_pairs(df: DataFrame) -> list[Pair]:
    """Return all pairs of numeric columns, with the names in each pair in code point order."""
    return list(combinations(sorted(numeric_columns(df)), 2))


class ColumnPairs:
    """An indexed list of column pairs. ``names`` holds the distinct column names across all pairs."""

    def __init__(self, pairs: Iterable[Pair]):
        self.pairs = list(pairs)
        self.names = list(dict.fromkeys(chain.from_iterable(self.pairs)))
        self.indexes = [
            (self.names.index(a), self.names.index(b)) for a, b in self.pairs
        ]

    def finite_values(self, df: DataFrame) -> DataFrame:
        """Select the columns as ``c0``, ``c1``, etc., replacing non-finite values with null.

        Integer columns keep full precision.
        """
        integer_cols = get_columns_by_family(df, "integer")
        values = (
            finite(name, "bigint" if name in integer_cols else "double")
            for name in self.names
        )
        return df.select(*(value.alias(f"c{i}") for i, value in enumerate(values)))

    def labels(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table from ``pair`` id to ``col_a`` and ``col_b``."""
        rows = [(pair_id, a, b) for pair_id, (a, b) in enumerate(self.pairs)]
        return literal_frame(spark, rows, pair="bigint", col_a="string", col_b="string")

    def complete(self, stats: DataFrame, count_cols: Sequence[str]) -> DataFrame:
        """Replace pair ids with column names in ``stats``, which has one row per pair.

        Pairs missing from ``stats`` are included with ``count_cols`` set to 0.
        """
        joined = self.labels(stats.sparkSession).join(
            F.broadcast(stats), "pair", "left"
        )
        return joined.drop("pair").fillna(0, list(count_cols))


def aggregate_chunks(
    df: DataFrame,
    reducer: Callable[[pa.Table], Iterable[tuple]],
    schema: Mapping[str, str],
) -> DataFrame:
    """Apply ``reducer`` to each bounded-size chunk of ``df`` and return the partial aggregates."""
    if not df.columns:
        return literal_frame(df.sparkSession, [], **schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_CHUNK):
            yield from to_arrow_table(
                reducer(pa.Table.from_batches(chunk)), schema
            ).to_batches()

    return df.mapInArrow(aggregate_partition, to_ddl(schema))


def to_arrow_table(rows: Iterable[tuple], schema: Mapping[str, str]) -> pa.Table:
    """Convert rows of ``bigint`` and ``double`` values to an Arrow table."""
    arrow_types = {
        name: pa.int64() if dtype == "bigint" else pa.float64()
        for name, dtype in schema.items()
    }
    columns = list(zip(*rows)) or [()] * len(arrow_types)
    return pa.table(dict(zip(arrow_types, columns)), schema=pa.schema(arrow_types))


def extract_values_and_mask(
    columns: Sequence[pa.Array | pa.ChunkedArray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each column as a NumPy array with nulls filled with 0, along with a validity mask."""
    values = [np.asarray(column.fill_null(0)) for column in columns]
    return values, np.array([np.asarray(column.is_valid()) for column in columns])


def iter_pairwise_complete_rows(
    valid_mask: np.ndarray, pair_indexes: Sequence[tuple[int, int]]
) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Yield each pair's id, its two column indexes, and the row indexes where both are non-null.

    Pairs with no such rows are skipped.
    """
    for pair_id, (a, b) in enumerate(pair_indexes):
        row_indexes = np.flatnonzero(valid_mask[a] & valid_mask[b])
        if row_indexes.size:
            yield pair_id, a, b, row_indexes
