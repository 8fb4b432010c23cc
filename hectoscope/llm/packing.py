"""Pack tokenized documents into fixed-length sequences, splitting only those that are too long.

:func:`tokenize_into_pieces` tokenizes and splits the documents, :func:`pack_pieces` assigns each
piece a sequence and offset, and :func:`assemble_sequences` concatenates the pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.llm.arrays import iter_utf8_bytes
from hectoscope.llm.patterns import Layout, plan_layouts
from hectoscope.llm.rows import with_cumulative_offset
from hectoscope.llm.tokens import ID_BYTES, TokenEncoder, pack_token_ids
from hectoscope.sources.scratch import materialize

_DOCUMENT_BATCH_SIZE = 512
_PIECE_SCHEMA = "doc_id long, twin long, piece int, start long, length long, ids binary"
_RUN_COLUMNS = (
    "_length",
    "_first_rank",
    "_end_rank",
    "_pieces",
    "_first_sequence",
    "_offset",
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split every ``capacity`` tokens.

    Returns ``doc_id``, ``twin`` (a surrogate key that distinguishes rows with duplicate or null
    ids), a zero-based ``piece`` index, ``start``, ``length`` and ``ids`` as little-endian unsigned
    32-bit integers. A null or empty text yields only ``eos_token_id``. Duplicate rows each produce
    their own pieces; other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    eos_bytes = pack_token_ids([eos_token_id])
    bytes_per_piece = capacity * ID_BYTES

    def tokenize_batch(batch: pa.RecordBatch, encoder: TokenEncoder) -> pa.RecordBatch:
        row_indices, piece_indices, pieces = [], [], []
        for row_index, text in enumerate(iter_utf8_bytes(batch["text"])):
            ids = encoder.encode(text) + eos_bytes
            for piece_index, start in enumerate(range(0, len(ids), bytes_per_piece)):
                row_indices.append(row_index)
                piece_indices.append(piece_index)
                pieces.append(ids[start : start + bytes_per_piece])
        return pa.record_batch(
            {name: batch[name].take(row_indices) for name in ("doc_id", "twin")}
            | {
                "piece": pa.array(piece_indices, pa.int32()),
                "start": [piece_index * capacity for piece_index in piece_indices],
                "length": [len(piece) // ID_BYTES for piece in pieces],
                "ids": pieces,
            }
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_cache = tokenizer_broadcast.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = TokenEncoder(worker_cache["definition"])
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
                yield tokenize_batch(
                    batch.slice(start, _DOCUMENT_BATCH_SIZE), worker_cache["encoder"]
                )

    # Most ids are duplicated after mixing, so key rows by position rather than by content.
    texts = docs.selectExpr(
        "bigint(doc_id) doc_id", "monotonically_increasing_id() twin", "text"
    )
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int, depth: int = 3) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces, aiming to minimise the sequence count.

    Requires ``twin``, ``piece`` and ``length``, and passes other columns through; drop ``ids``
    first if only the assignments are needed. Sequences are numbered from 0, and each is filled
    from offset 0 without gaps. Pieces of equal length are assigned in hash order.

    Only the length histogram is collected to the driver, where it is fitted with patterns of up to
    ``depth`` pieces. The histogram and the resulting plan are bounded by ``capacity``, regardless
    of corpus size.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), compression="zstd")
    histogram = dict(pieces.groupBy("length").count().collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    runs = pieces.sparkSession.createDataFrame(
        _build_run_table(plan_layouts(histogram, capacity, depth))
    )

    ranked = with_cumulative_offset(pieces, ["length"], ["twin", "piece"], F.lit(1))
    join_condition = F.expr(
        "length = _length AND before >= _first_rank AND before < _end_rank"
    )
    return ranked.join(F.broadcast(runs), join_condition).select(
        *pieces.columns,
        F.expr("_first_sequence + (before - _first_rank) DIV _pieces AS sequence_id"),
        F.expr("_offset + (before - _first_rank) % _pieces * length AS offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded ``ids`` and the metadata of its ``pieces``."""
    piece_metadata = F.struct("offset", "length", "doc_id", "start")
    return packed_pieces.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list(piece_metadata)).alias("pieces"),
    )


def _build_run_table(layouts: list[Layout]) -> pa.Table:
    """Build a lookup table mapping each layout run to a rank range among pieces of its length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for _, runs, repeats in layouts:
        offset = 0
        for length, n_pieces in runs:
            first_rank = next_rank[length]
            next_rank[length] += n_pieces * repeats
            run = length, first_rank, next_rank[length], n_pieces, sequence_id, offset
            rows.append(dict(zip(_RUN_COLUMNS, run)))
            offset += length * n_pieces
        sequence_id += repeats
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_RUN_COLUMNS, pa.int64()))
    )
