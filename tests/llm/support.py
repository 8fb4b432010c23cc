"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document twin count kept node size shard slot key high length root before".split()
)


def random_text(seed: int, n_words: int) -> str:
    """Generate random words from a synthetic vocabulary shared by all texts."""
    word_ids = random.Random(seed).choices(range(3000), k=n_words)
    return " ".join(
        "".join(chr(97 + n // 15**i % 15) for i in range(3)) for n in word_ids
    )


def document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text)`` or ``(doc_id, text, source)``."""
    full_rows = [
        (
            doc_id,
            text,
            text and "en",
            *(source or ["web"]),
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from :func:`document_table`, adding columns to test name collisions."""
    return with_conflicting_columns(spark.createDataFrame(document_table(rows)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Coalesce to three partitions; add :data:`CONFLICTING_COLUMNS` and one that needs quoting."""
    return df.coalesce(3).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, duplicate IDs and rows."""
    return [
        (900, None, None),
        (901, "", "web"),
        (902, " \t\n\r\x0b\x0c\n", "books"),
        (903, "Éa ÉA a\u00a0b \U0001f37a\n日本語", "é"),
        (904, random_text(904, 40_000), "books"),
        (905, random_text(1905, 30), "web"),
        (905, random_text(2905, 30), "web"),
        *[(906, random_text(906, 30), None)] * 3,
        (None, random_text(907, 30), "web"),
        (None, None, None),
        (-(2**63), "one", "web"),
        (2**63 - 1, "two words", "web"),
    ]


def query(statement: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB statement against the given tables and return the result."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node."""
    component_by_node = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            for node in merged:
                component_by_node[node] = merged
    return component_by_node


def min_non_null(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null ID, or ``None`` if there is none."""
    return min((x for x in ids if x is not None), default=None)
