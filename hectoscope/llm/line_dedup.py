"""Cross-document line deduplication, backed by an index that supports upserts and deletes."""

from __future__ import annotations

import json
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.frames import literal_frame
from hectoscope.llm.arrays import iter_utf8_bytes
from hectoscope.llm.cuckoo import CuckooFilter
from hectoscope.llm.rows import ROW_KEY, with_row_key, evaluate_once
from hectoscope.operators.joins import lookup_join, null_safe_join
from hectoscope.sources.commits import current_folder, new_result
from hectoscope.sources.scratch import materialize

_LINE_KEY_COLUMNS = ["high", "low"]
_TABLES = ("references", "counts", "common")


@dataclass(frozen=True)
class LineIndex:
    """Inverted index from lines to documents. Updates return a new index; the old one stays valid.

    Texts are split at line feeds. A line's key is the line with leading and trailing ASCII
    whitespace stripped and A-Z lowercased; keys shorter than ``min_chars`` code points are not
    indexed. A key is common if at least ``min_docs`` documents contain it, and its ``keeper`` is
    the largest of their ids. Rows with the same ``doc_id`` count as one document, and null is the
    smallest id.

    ``references`` maps each key's 128-bit hash to its documents, ``counts`` stores each key's exact
    reference count and ``keeper``, and ``common`` is the subset of ``counts`` with common keys.
    ``filter`` is a cuckoo filter of the common keys, at four bytes each. It lets other lines skip
    the exact lookup, and texts without a common line skip the shuffle. A key is added to or removed
    from the filter only when its count crosses ``min_docs``, which makes deletion safe. An update
    scans these tables, which are at most a tenth of the corpus size, but reads only the new text.
    """

    references: DataFrame
    counts: DataFrame
    common: DataFrame
    filter: CuckooFilter
    min_chars: int
    min_docs: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_chars: int = 40, min_docs: int = 5
    ) -> LineIndex:
        """Build an index from ``docs``, which may be empty."""
        references = materialize(_build_line_references(docs, min_chars))
        counts = materialize(_count_references(references))
        common = materialize(counts.filter(F.col("n_docs") >= min_docs))
        return cls(
            references, counts, common, CuckooFilter.of(common), min_chars, min_docs
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Return a new index with ``docs`` upserted by ``doc_id``."""
        return self._replacing(
            docs, materialize(_build_line_references(docs, self.min_chars))
        )

    def delete(self, ids: DataFrame) -> LineIndex:
        """Return a new index without the given ``doc_id`` values. Unknown ids are ignored."""
        return self._replacing(ids, self.references.limit(0))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop every line with a common key, except in that key's ``keeper`` document.

        Returns one row per input row, including duplicates: ``doc_id``, the remaining ``text``,
        the original ``n_lines``, ``removed`` (zero-based ``line_no`` and ``line``, for
        :func:`restore_text`) and the input ``document``. A null or empty text counts as one empty
        line, and a text with all its lines removed becomes an empty string.
        """
        rows = with_row_key(docs)
        lines = _explode_line_keys(
            rows.select(*ROW_KEY, "document.text"), self.min_chars
        )
        common_lines = lookup_join(
            materialize(self.filter.matches(lines)),
            self.common,
            _LINE_KEY_COLUMNS,
            "inner",
        )
        lines_to_drop = common_lines.filter("NOT doc_id <=> keeper").groupBy(*ROW_KEY)
        lines_to_drop = lines_to_drop.agg(
            F.sort_array(F.collect_list("line_no")).alias("dropped")
        )

        # The drop lists grow with the corpus, so use a sort-merge join and shuffle only candidates.
        is_candidate = self._may_hold_common_line(F.col("document.text"))
        annotated = null_safe_join(
            rows.filter(is_candidate), lines_to_drop.hint("merge"), ROW_KEY, "left"
        )
        annotated = annotated.unionByName(
            rows.filter(~is_candidate), allowMissingColumns=True
        )

        text = F.coalesce("document.text", F.lit(""))
        dropped_line_nos = F.coalesce("dropped", F.array().cast("array<int>"))

        def join_retained_lines(text_lines: Column) -> Column:
            retained_line_nos = F.array_except(
                F.sequence(F.lit(0), F.size(text_lines) - 1), dropped_line_nos
            )
            return F.array_join(
                F.transform(retained_line_nos, lambda n: text_lines[n]), "\n"
            )

        def get_removed_lines(text_lines: Column) -> Column:
            return F.transform(
                dropped_line_nos, lambda n: _line_struct(n, text_lines[n])
            )

        text_lines = F.split(text, "\n")
        is_unchanged = F.isnull("dropped")
        n_line_feeds = F.octet_length(text) - F.octet_length(
            F.replace(text, F.lit("\n"))
        )
        return annotated.select(
            "doc_id",
            F.when(is_unchanged, text)
            .otherwise(evaluate_once(text_lines, join_retained_lines))
            .alias("text"),
            (n_line_feeds + 1).alias("n_lines"),
            evaluate_once(F.when(~is_unchanged, text_lines), get_removed_lines).alias(
                "removed"
            ),
            "document",
        )

    def save(self, output: str) -> None:
        """Atomically commit this index as the current version in the ``output`` folder."""
        spark = self.counts.sparkSession
        filter_shape = [
            self.filter.n_shards,
            self.filter.bucket_bits,
            self.filter.n_keys,
        ]
        parameters = {
            "filter": filter_shape,
            "min_chars": self.min_chars,
            "min_docs": self.min_docs,
        }
        with new_result(spark, output, "line index") as folder:
            for name in _TABLES:
                getattr(self, name).write.parquet(f"{folder}/{name}")
            self.filter.shards.write.parquet(f"{folder}/filter")
            parameters_df = literal_frame(
                spark, [[json.dumps(parameters)]], value="string"
            )
            parameters_df.write.text(f"{folder}/parameters")

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> LineIndex:
        """Load the index most recently saved to ``output``."""
        folder = current_folder(spark, output)
        parameters = json.loads(spark.read.text(f"{folder}/parameters").first().value)
        shards = spark.read.parquet(f"{folder}/filter")
        tables = (spark.read.parquet(f"{folder}/{name}") for name in _TABLES)
        return cls(
            *tables, CuckooFilter(shards, *parameters.pop("filter")), **parameters
        )

    def _may_hold_common_line(self, text: Column) -> Column:
        probe = self.filter.local_probe()
        min_chars = self.min_chars
        if probe is None:
            return F.lit(True)

        def probe_texts(texts: pa.Array) -> pa.Array:
            hashed_docs = (
                _hash_lines(doc, min_chars) for doc in iter_utf8_bytes(texts)
            )
            return pa.array(
                [any(probe(*key) for _, key in lines) for lines in hashed_docs],
                pa.bool_(),
            )

        return F.arrow_udf(probe_texts, "boolean")(text)

    def _replacing(self, ids: DataFrame, new_references: DataFrame) -> LineIndex:
        """Replace the references of ``ids`` with ``new_references``; recount only affected keys."""
        ids = materialize(
            ids.selectExpr("bigint(doc_id) AS doc_id", "true AS gone").distinct()
        )
        flagged = lookup_join(self.references, ids, ["doc_id"])
        affected_keys = (
            flagged.filter("gone")
            .select(_LINE_KEY_COLUMNS)
            .union(new_references.select(_LINE_KEY_COLUMNS))
        )
        affected_keys = materialize(affected_keys.distinct())
        references = materialize(
            flagged.filter("gone IS NULL").drop("gone").unionByName(new_references)
        )

        new_counts = materialize(
            _count_references(
                lookup_join(references, affected_keys, _LINE_KEY_COLUMNS, "inner")
            )
        )
        new_common = new_counts.filter(F.col("n_docs") >= self.min_docs)
        old_common = self.common.join(affected_keys, _LINE_KEY_COLUMNS, "left_semi")
        counts = materialize(
            self.counts.join(affected_keys, _LINE_KEY_COLUMNS, "left_anti").unionByName(
                new_counts
            )
        )
        common = materialize(
            self.common.join(affected_keys, _LINE_KEY_COLUMNS, "left_anti").unionByName(
                new_common
            )
        )

        if self.filter.has_room_for(common.count()):
            inserts = new_common.join(
                old_common, _LINE_KEY_COLUMNS, "left_anti"
            ).withColumn("change", F.lit(1))
            deletes = old_common.join(
                new_common, _LINE_KEY_COLUMNS, "left_anti"
            ).withColumn("change", F.lit(-1))
            new_filter = self.filter.changed(materialize(inserts.unionByName(deletes)))
        else:
            new_filter = CuckooFilter.of(common, self.filter.bucket_bits)
        return replace(
            self, references=references, counts=counts, common=common, filter=new_filter
        )


def restore_text() -> Column:
    """Rebuild the text of a :meth:`LineIndex.deduplicate` row by reinserting its removed lines."""
    retained_line_nos = F.array_except(
        F.expr("sequence(0, n_lines - 1)"), F.col("removed.line_no")
    )
    lines = F.zip_with(
        retained_line_nos,
        F.slice(F.split("text", "\n"), 1, F.size(retained_line_nos)),
        _line_struct,
    )
    return F.array_join(F.sort_array(F.concat(lines, F.col("removed")))["line"], "\n")


def _line_struct(line_no: Column, line: Column) -> Column:
    return F.struct(line_no.alias("line_no"), line.alias("line"))


def _build_line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = _explode_line_keys(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), min_chars
    )
    return lines.select(*_LINE_KEY_COLUMNS, "doc_id").distinct()


def _count_references(references: DataFrame) -> DataFrame:
    aggregates = F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
    return references.groupBy(_LINE_KEY_COLUMNS).agg(*aggregates)


def _explode_line_keys(texts: DataFrame, min_chars: int) -> DataFrame:
    """Explode ``text``, the last column, into ``line_no`` and a hashed key per indexable line."""
    passthrough_cols = texts.columns[:-1]

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, line_nos, hashes = [], [], array("q")
            for row_index, text in enumerate(iter_utf8_bytes(batch.columns[-1])):
                for line_no, key in _hash_lines(text, min_chars):
                    row_indices.append(row_index)
                    line_nos.append(line_no)
                    hashes.extend(key)
            passthrough_arrays = (
                batch.select(passthrough_cols)
                .take(pa.array(row_indices, pa.int32()))
                .columns
            )
            hash_halves = np.frombuffer(hashes, np.int64).reshape(-1, 2).T
            columns = [
                *passthrough_arrays,
                pa.array(line_nos, pa.int32()),
                *map(pa.array, hash_halves),
            ]
            yield pa.record_batch(
                columns, names=[*passthrough_cols, "line_no", *_LINE_KEY_COLUMNS]
            )

    schema = texts.selectExpr(
        *passthrough_cols, "0 AS line_no", "0L AS high", "0L AS low"
    ).schema
    return texts.mapInArrow(explode_batches, schema.toNullable())


def _hash_lines(text: bytes, min_chars: int) -> Iterator[tuple[int, tuple[int, int]]]:
    for line_no, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        if len(key.decode(errors="replace")) >= min_chars:
            yield line_no, struct.unpack(">2q", xxhash.xxh3_128_digest(key))
