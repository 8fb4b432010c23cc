"""Selected columns materialized as compressed row blocks for reuse across multiple passes.

Each block is dictionary-encoded: it stores each column's distinct values and one code per row.
Anything that depends only on the value, such as its bin, rank or deviation from the mean, can then
be computed once per distinct value.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import get_columns_by_family, numeric_columns, quoted
from hectoscope.functions.frames import literal_frame
from hectoscope.operators.pairs import ColumnPairs
from hectoscope.sources.scratch import materialize

# Maximum rows per block, reduced if rows times column pairs would exceed MAX_BLOCK_VALUES.
MAX_BLOCK_ROWS = 2**16
MAX_BLOCK_VALUES = 2**25

INFINITIES = (-np.inf, np.inf)

# Keep row groups small: these rows are large, and Spark reads thousands at once within a row group.
_BLOCK_WRITE_OPTIONS = {"parquet.block.row.count.limit": "4", "compression": "none"}

# Sentinel pair indexes under which a block reports each column's finite and distinct value counts.
_PRESENT, _DISTINCT = -1, -2
_BLOCK_SCHEMA = "data binary, spans array<struct<pair long, side long, n long, low double, high double>>"
_SPAN_TYPE = pa.struct(
    dict.fromkeys(["pair", "side", "n"], pa.int64())
    | dict.fromkeys(["low", "high"], pa.float64())
)


class Block:
    """A dictionary-encoded block of rows, used on executors.

    For each column, ``levels`` holds the sorted distinct finite values and ``codes`` holds each
    row's index into them. Rows without a finite value get the code one past the last level.
    ``n_infinite`` counts how many of those rows hold each of the :data:`INFINITIES`.
    """

    def __init__(
        self,
        levels: Sequence[np.ndarray],
        codes: Sequence[np.ndarray],
        n_infinite: np.ndarray,
        block_id: int = 0,
    ):
        self.levels = levels
        self.n_infinite = n_infinite
        self.number = block_id
        self.codes = [col_codes.astype(np.intp, copy=False) for col_codes in codes]

    @cached_property
    def totals(self) -> list[np.ndarray]:
        """Row counts per level for each column."""
        return [self._count(column, codes) for column, codes in enumerate(self.codes)]

    def counts(self, column: int, other_column: int) -> np.ndarray:
        """Count the rows per level of ``column`` where ``other_column`` is also finite."""
        return self.totals[column] - self._count(
            column, self.codes[column][self._gaps[other_column]]
        )

    @cached_property
    def _gaps(self) -> list[np.ndarray]:
        return [
            np.flatnonzero(codes == len(levels))
            for levels, codes in zip(self.levels, self.codes)
        ]

    def _count(self, column: int, codes: np.ndarray) -> np.ndarray:
        return np.bincount(codes, minlength=len(self.levels[column]) + 1)[:-1]


@dataclass(frozen=True)
class Blocks:
    """Materialized blocks and the statistics collected while writing them.

    ``table`` holds each ``block`` ID and its serialized ``data``. ``names`` lists the stored
    columns, paired columns first. ``spans`` maps (pair index, column index) to that column's
    (count, min, max) over the rows where both columns of the pair are finite. For each paired
    column, ``n_present`` is its finite value count and ``n_listed`` is the sum of its per-block
    distinct counts.
    """

    pairs: ColumnPairs
    names: list[str]
    table: DataFrame
    spans: dict[tuple[int, int], tuple[int, float, float]]
    n_present: list[int]
    n_listed: list[int]

    @classmethod
    def store(
        cls, df: DataFrame, pairs: ColumnPairs, extra: Sequence[str] = ()
    ) -> Blocks:
        """Materialize the paired and ``extra`` columns in one scan, without shuffling them."""
        indexes = pairs.indexes
        names = list(dict.fromkeys([*pairs.names, *extra]))
        if not names:
            empty_df = literal_frame(df.sparkSession, [], block="bigint", data="binary")
            return cls(pairs, names, empty_df, {}, [], [])
        rows_per_block = max(
            1, min(MAX_BLOCK_ROWS, MAX_BLOCK_VALUES // max(1, len(indexes)))
        )
        col_indexes = range(len(pairs.names))

        def iter_block_stats(block: Block) -> Iterator[tuple]:
            for pair, (a, b) in enumerate(indexes):
                for column, other_column in ((a, b), (b, a)):
                    counts = block.counts(column, other_column)
                    if n := int(counts.sum()):
                        is_present = counts > 0
                        bounds = block.levels[column][
                            [is_present.argmax(), -1 - is_present[::-1].argmax()]
                        ]
                        yield pair, column, n, *map(float, bounds)
            for i in col_indexes:
                yield _PRESENT, i, int(block.totals[i].sum()), None, None
                yield _DISTINCT, i, len(block.levels[i]), None, None

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in encoded(batches, rows_per_block):
                block_stats = pa.array(
                    [list(iter_block_stats(block))], pa.list_(_SPAN_TYPE)
                )
                yield pa.record_batch(
                    {"data": [_serialize_block(block)], "spans": block_stats}
                )

        categorical_cols = set(extra) - {*pairs.names, *numeric_columns(df)}
        serialized_df = encode_as_numeric(df, names, categorical_cols).mapInArrow(
            serialize_batches, _BLOCK_SCHEMA
        )
        # Block IDs are materialized, so a task retry cannot assign a block a different ID.
        indexed_df = serialized_df.withColumn("block", F.monotonically_increasing_id())
        blocks_df = materialize(indexed_df, **_BLOCK_WRITE_OPTIONS)
        stats = blocks_df.select(F.inline("spans")).groupBy("pair", "side")
        stats = stats.agg(F.sum("n"), F.min("low"), F.max("high"))
        spans = {row[:2]: row[2:] for row in stats.collect()}
        counts = [
            [spans.pop((x, i), [0])[0] for i in col_indexes]
            for x in (_PRESENT, _DISTINCT)
        ]
        return cls(pairs, names, blocks_df.select("block", "data"), spans, *counts)


def encode_as_numeric(
    df: DataFrame, names: Sequence[str], categorical_cols: Collection[str]
) -> DataFrame:
    """Convert columns to the numeric types stored in blocks, keeping integers exact.

    ``categorical_cols`` are hashed: categories only need distinct identifiers, and the collision
    risk of a 64-bit hash is negligible for a hundred categories.
    """
    integer_cols = get_columns_by_family(df, "integer")

    def to_numeric_expr(name: str) -> str:
        if name in categorical_cols:
            return f"if({quoted(name)} IS NULL, null, xxhash64({quoted(name)}))"
        return f"{'bigint' if name in integer_cols else 'double'}({quoted(name)})"

    return df.selectExpr(
        *(f"{to_numeric_expr(name)} AS c{i}" for i, name in enumerate(names))
    )


def encoded(
    batches: Iterable[pa.RecordBatch], n_rows: int = MAX_BLOCK_ROWS
) -> Iterator[Block]:
    """Dictionary-encode the output of :func:`encode_as_numeric` into blocks. Runs on executors."""
    for chunk in iter_chunks(batches, n_rows):
        levels, codes, n_infinite = zip(*map(_dictionary_encode, chunk.columns))
        yield Block(levels, codes, np.array(n_infinite, np.int64))


def opened(batches: Iterable[pa.Table | pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize blocks from batches of the materialized table. Runs on executors."""
    for batch in batches:
        for block_id, data in zip(batch["block"].to_pylist(), batch["data"]):
            list_arrays = pa.ipc.open_stream(data.as_py()).read_next_batch().columns
            n_infinite, *arrays = (array.values.to_numpy() for array in list_arrays)
            n_cols = len(arrays) // 2
            yield Block(
                arrays[:n_cols],
                arrays[n_cols:],
                n_infinite.reshape(n_cols, -1),
                block_id,
            )


def iter_chunks(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Rechunk batches into tables of ``n_rows`` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while len(buffer) >= n_rows:
            yield buffer[:n_rows]
            buffer = buffer[n_rows:]
    if buffer:
        yield buffer


def _dictionary_encode(
    column: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    dict_array = column.combine_chunks().dictionary_encode()
    dictionary = dict_array.dictionary.to_numpy()
    raw_codes = dict_array.indices.fill_null(len(dictionary)).to_numpy()
    finite_codes = np.flatnonzero(np.isfinite(dictionary))
    # Adding 0 turns -0.0 into 0.0.
    levels, inverse = np.unique(dictionary[finite_codes] + 0, return_inverse=True)
    code_map = np.full(len(dictionary) + 1, len(levels))
    code_map[finite_codes] = inverse
    infinite_codes = (np.flatnonzero(dictionary == infinity) for infinity in INFINITIES)
    n_infinite = [
        sum(np.count_nonzero(raw_codes == i) for i in codes) for codes in infinite_codes
    ]
    return levels, code_map.take(raw_codes), n_infinite


def _serialize_block(block: Block) -> bytes:
    dtypes = (np.min_scalar_type(len(levels)) for levels in block.levels)
    arrays = [
        block.n_infinite.ravel(),
        *block.levels,
        *map(np.ndarray.astype, block.codes, dtypes),
    ]
    list_arrays = [pa.ListArray.from_arrays([0, len(array)], array) for array in arrays]
    table = pa.table({str(i): array for i, array in enumerate(list_arrays)})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
