"""Merge-on-read Parquet tables with appends, upserts and atomic multi-table transactions.

Writes store only the changed rows, and reads apply these change sets to the latest full snapshot.
As change sets accumulate, small ones are merged; once they reach a significant fraction of the
table's size, they are compacted into a new snapshot. This keeps write amplification low.

An indexed table is sorted by one integer column and written with small Parquet pages, so a key
lookup reads only the relevant pages, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hectoscope.functions.frames import union_all
from hectoscope.settings import get_setting
from hectoscope.sizing import estimated_bytes
from hectoscope.sources import files
from hectoscope.sources.commits import CommitLog
from hectoscope.sources.keys import can_broadcast_keys, build_key_filter
from hectoscope.sources.scratch import write_parquet

# Ratio of total change set size to snapshot size at which a full rewrite is worth its cost.
COMPACTION_THRESHOLD = 0.2

ROWS_PER_PAGE = 1000
# Limits on the key ranges a lookup pushes down to Parquet, and on the buckets merged to build them.
MOST_KEY_RANGES, MOST_KEY_CELLS = 64, 4096


class TableStore:
    """Manage the tables in a job's output folder. Each table takes either appends or upserts.

    ``indexed`` maps each table that supports lookups to its index column.
    """

    def __init__(
        self, spark: SparkSession, root: str, indexed: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self._indexed = indexed or {}
        # Each table's snapshot, followed by its change sets, oldest first.
        self._tables: dict[str, list[DataFrame]] = {}
        self._folder: str | None = None

    def has(self, table: str) -> bool:
        """Return whether the table has been written."""
        return bool(self._parts(table))

    def read(self, table: str) -> DataFrame:
        """Read the table's current state. Later writes do not affect the returned DataFrame."""
        if not self.has(table):
            raise FileNotFoundError(f"no table {table} in {self.log.root}")
        return _apply_changes(self._parts(table), in_place=True)

    def lookup(self, table: str, keys: DataFrame) -> DataFrame:
        """Return the rows of an indexed table that match ``keys``, which should be materialized."""
        column = self._indexed[table]
        in_range = _build_range_predicate(keys, column)
        key_filter = build_key_filter(keys, column)
        return _apply_changes(
            [key_filter(part.filter(in_range)) for part in self._parts(table)]
        )

    @contextmanager
    def transaction(self, label: str = "change") -> Iterator[None]:
        """Commit the block's writes atomically on exit. Each table may be written only once."""
        try:
            with self.log.commit(label) as self._folder:
                yield
        except BaseException:
            self._tables.clear()
            raise
        finally:
            self._folder = None

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self._tables[table] = [self._write(table, "whole", df)]
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        return (
            self._add_changes(table, df) if self.has(table) else self.replace(table, df)
        )

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        cleared: DataFrame | None = None,
    ) -> DataFrame:
        """Delete rows whose key is in ``df`` or ``cleared``, then insert ``df``.

        Returns the inserted rows as written. Key columns must not be null. Their names are stored
        in the change set's metadata, so readers do not need to supply them.
        """
        if not self.has(table):
            return self.replace(table, df)
        changes = df.withColumn("_removed", F.lit(False))
        if cleared is not None:
            tombstones = cleared.select(*key, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        version = F.lit(len(self.log)).alias("_change", metadata={"key": list(key)})
        written_df = self._add_changes(table, changes.select("*", version))
        return written_df.filter("NOT _removed").select(*df.columns)

    def _write(self, table: str, part: str, df: DataFrame) -> DataFrame:
        if self._folder is None:
            raise RuntimeError("tables can only be written inside a transaction")
        path = f"{self._folder}/{table}/{part}"
        index_col = self._indexed.get(table)
        if index_col is None:
            return write_parquet(df, path)
        partitioned_df = df if part == "changes" else df.repartitionByRange(index_col)
        write_options = {"parquet.page.row.count.limit": str(ROWS_PER_PAGE)}
        return write_parquet(
            partitioned_df.sortWithinPartitions(index_col), path, **write_options
        )

    def _add_changes(self, table: str, df: DataFrame) -> DataFrame:
        written_df = self._write(table, "changes", df)
        parts = self._tables[table] = [*self._parts(table), written_df]
        if len(parts) > max(int(get_setting(self.spark, "changeSetsBeforeRewrite")), 2):
            sizes = list(map(estimated_bytes, parts))
            if sum(sizes[1:]) >= COMPACTION_THRESHOLD * sizes[0]:
                self.replace(table, self.read(table))
            else:
                # Size-tiered compaction: merge a change set once the newer ones add up to its
                # size, so a row is rewritten about once each time its change set doubles.
                candidates = (
                    i for i in range(1, len(parts)) if sizes[i] <= sum(sizes[i + 1 :])
                )
                start = min(next(candidates, len(parts)), len(parts) - 2)
                parts[start:] = [
                    self._write(
                        table, f"merged_{start}", _combine_change_sets(parts[start:])
                    )
                ]
        return written_df

    def _parts(self, table: str) -> list[DataFrame]:
        if table not in self._tables:
            self._tables[table] = list(
                map(self.spark.read.parquet, _live_paths(self.log, table))
            )
        return self._tables[table]


def superseded_folders(spark: SparkSession, output: str) -> list[str]:
    """List the folders in any job's output that neither current nor future results depend on.

    These hold replaced results and orphaned writes from killed runs. The library does not delete
    them, but they are safe to delete once no reader is using them.
    """
    log = CommitLog(spark, output)
    existing = [folder for folder in log if files.exists(spark, folder)]
    if log.ends_with("run"):
        live = {log[-1]}
    else:
        tables = {
            table for folder in existing for table in files.list_names(spark, folder)
        }
        live = {
            path.rsplit("/", 2)[0]
            for table in tables
            for path in _live_paths(log, table)
        }
    return sorted({*existing, *log.unfinished(abandoned_only=True)} - live)


def _live_paths(log: CommitLog, table: str) -> list[str]:
    """Return the paths of the table's latest snapshot and the change sets that apply to it."""
    writes = []
    for folder in reversed(log):
        # A commit that triggered compaction contains two parts; the compacted one sorts last.
        if part := max(files.list_names(log.spark, f"{folder}/{table}"), default=None):
            writes.append((part, f"{folder}/{table}/{part}"))
            if part == "whole":
                break
    paths = []
    for part, path in reversed(writes):
        start = (
            int(part.removeprefix("merged_"))
            if part.startswith("merged_")
            else len(paths)
        )
        paths[start:] = [path]
    return paths


def _combine_change_sets(change_sets: Sequence[DataFrame]) -> DataFrame:
    """Merge change sets, keeping all appended rows or each key's rows from its latest upsert."""
    changes = union_all(change_sets)
    if len(change_sets) == 1 or "_change" not in changes.columns:
        return changes
    rank = F.rank().over(
        Window.partitionBy(*_get_key_columns(changes)).orderBy(F.desc("_change"))
    )
    return changes.withColumn("_age", rank).filter("_age = 1").drop("_age")


def _apply_changes(parts: Sequence[DataFrame], in_place: bool = False) -> DataFrame:
    """Apply change sets to the snapshot. ``in_place`` broadcasts the changed keys if they fit."""
    snapshot, *change_sets = parts
    if not change_sets or "_change" not in change_sets[0].columns:
        return union_all(parts)
    key = _get_key_columns(change_sets[0])
    changes = union_all(change_sets)
    if in_place and can_broadcast_keys(changes.select(*key)):
        changed_keys = F.broadcast(
            changes.groupBy(*key).agg(F.max("_change").alias("_latest"))
        )
        latest = changes.join(changed_keys, key).filter("_change >= _latest")
    else:
        changed_keys = changes.select(*key).distinct()
        latest = _combine_change_sets(change_sets)
    unchanged = snapshot.join(changed_keys, key, "left_anti")
    upserts = latest.filter("NOT _removed")
    return unchanged.select(*snapshot.columns).union(upserts.select(*snapshot.columns))


def _get_key_columns(changes: DataFrame) -> list[str]:
    return changes.schema["_change"].metadata["key"]


def _build_range_predicate(keys: DataFrame, column: str) -> Column:
    """Build a bounded-size range predicate that covers all ``keys`` and skips the widest gaps."""
    bucket_exprs = [f"shiftright(bigint({column}), {bits})" for bits in range(0, 64, 6)]
    by_level = keys.selectExpr(f"posexplode(array({', '.join(bucket_exprs)}))").groupBy(
        "pos"
    )
    bucket_counts = by_level.agg(F.approx_count_distinct("col", 0.2)).collect()
    finest_level = min(
        (level for level, n in bucket_counts if n <= MOST_KEY_CELLS), default=0
    )
    bounds = sorted(
        keys.groupBy(F.expr(bucket_exprs[finest_level]))
        .agg(F.min(column), F.max(column))
        .collect()
    )
    if not bounds:
        return F.lit(False)
    widest_gaps = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][2] - bounds[i][1]
    )
    split_points = [0, *sorted(widest_gaps[: MOST_KEY_RANGES - 1]), len(bounds)]
    ranges = (
        (bounds[start][1], bounds[end - 1][2]) for start, end in pairwise(split_points)
    )
    return F.expr(
        " OR ".join(f"{column} >= {low} AND {column} <= {high}" for low, high in ranges)
    )
