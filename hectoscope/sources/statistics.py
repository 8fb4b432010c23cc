"""Persist column statistics so that null counts are available without a table scan."""

from __future__ import annotations

import hashlib
import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from hectoscope.functions.columns import to_ddl, quoted
from hectoscope.functions.frames import literal_frame
from hectoscope.sizing import estimated_bytes
from hectoscope.sources import files
from hectoscope.sources.commits import CommitLog
from hectoscope.sources.footers import one_file_per_schema
from hectoscope.sources.jdbc import Database
from hectoscope.sources.scratch import get_shared_folder
from hectoscope.sources.staging import Source, read_raw_table, read_table, table_path

logger = logging.getLogger(__name__)

_STATISTICS_SCHEMA = {
    "column_name": "string",
    "position": "int",
    "data_type": "string",
    "n_rows": "bigint",
    "n_nulls": "bigint",
}


def column_statistics(
    spark: SparkSession,
    source: Source,
    name: str,
    folder: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Return row and null counts for each column of a staging table, cached in ``folder``.

    Statistics are computed on first use, when the table's files change, or if ``refresh`` is set.
    Changes to a database cannot be detected, so its statistics are reused until refreshed.
    """
    df = read_table(spark, source, name)
    folder = folder or f"{get_shared_folder(spark)}/statistics"
    log = CommitLog(spark, f"{folder}/{name}/{_fingerprint(df, source, name)}")
    if refresh or not log.folders:
        no_files = isinstance(source, str) and not df.inputFiles()
        n_rows, non_null_counts = (
            (0, {}) if no_files else read_non_null_counts(spark, source, name)
        )
        rows = [
            (col, position, dtype, n_rows, n_rows - non_null_counts.get(col, 0))
            for position, (col, dtype) in enumerate(df.dtypes, start=1)
        ]
        with log.commit() as path:
            literal_frame(spark, rows, **_STATISTICS_SCHEMA).write.parquet(path)
    return spark.read.schema(to_ddl(_STATISTICS_SCHEMA)).parquet(log.folders[-1])


def _fingerprint(df: DataFrame, source: Source, name: str) -> str:
    components = [
        source,
        getattr(source, "url", ""),
        estimated_bytes(df),
        sorted(df.inputFiles()),
    ]
    if isinstance(source, str):
        components.append(files.modified_at(df.sparkSession, table_path(source, name)))
    return hashlib.sha256(repr(components).encode()).hexdigest()[:24]


def read_non_null_counts(
    spark: SparkSession, source: Source, name: str
) -> tuple[int, dict[str, int]]:
    """Return the row count and the non-null counts (including NaN) by lowercase column name.

    Counts are pushed down to the database, or read from Parquet footers where possible.
    """
    if isinstance(source, Database):
        table = source.describe(spark, name)
        n_rows, *null_counts = source.counts(spark, table, table.columns)
        return n_rows, {
            column.name: n_rows - n for column, n in zip(table.columns, null_counts)
        }

    def compute_counts(session: SparkSession) -> tuple[int, dict[str, int]]:
        df = read_raw_table(session, source, name)
        count_exprs = (f"count({quoted(col)})" for col in df.columns)
        n_rows, *non_null_counts = df.selectExpr("count(*)", *count_exprs).first()
        return n_rows, dict(zip(map(str.lower, df.columns), non_null_counts))

    # Spark resolves footer columns by position, so all files must have the same schema.
    uris = (
        read_raw_table(spark, source, name).inputFiles()
        if isinstance(source, str)
        else []
    )
    if len(one_file_per_schema(spark, uris)) == 1:
        # Use a separate session so these reader settings do not affect the caller's queries.
        pushdown_session = spark.newSession()
        pushdown_session.conf.set("spark.sql.sources.useV1SourceList", "")
        pushdown_session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        try:
            return compute_counts(pushdown_session)
        except (Py4JJavaError, PySparkException):
            logger.info(
                "the footers of %s hold no null counts; scanning it instead", name
            )
    return compute_counts(spark)
