"""Test helpers for writing small staging tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hectoscope.sources.staging import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Settings under which even a tiny table is treated as too large to broadcast or sort in one task.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.hectoscope.maxSortBytes": "0",
    "spark.hectoscope.maxArrowGroupBytes": "16k",
    "spark.hectoscope.maxRowsPerKey": "100",
}


def arrow_table(table: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from rows given in the staging table's column order."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_source(source_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write all staging tables to ``source_dir`` as Parquet; omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), source_dir / f"{table}.parquet"
        )
    return str(source_dir)


def beer_sales(*sales: tuple[int | None, int | None, float | None]) -> list[tuple]:
    """Build sales history rows for one beer product from ``(customer, period, volume)`` tuples."""
    return [(i, 1, *sale[:2], "LAGER", 7, sale[2]) for i, sale in enumerate(sales)]


def month_range(start_period: int, count: int) -> list[int]:
    """Return ``count`` consecutive YYYYMM period codes starting at ``start_period``."""
    start = start_period // 100 * 12 + start_period % 100 - 1
    return [month // 12 * 100 + month % 12 + 1 for month in range(start, start + count)]


def run_sql(source_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted deterministically by value."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match ``expected``, ignoring order and floating-point rounding."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} is not {want}"


def assert_same_table(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same columns, types and rows."""
    got, want = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (result, expected)
    )
    assert [(f.name, f.type) for f in got.schema] == [
        (f.name, f.type) for f in want.schema
    ]
    assert_rows(got, collect_sorted_rows(want))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def metered(spark: SparkSession) -> Iterator[Counter]:
    """Yield counts of rows ``read`` and ``shuffled`` by the block's stages, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().nextJobId()
    totals = Counter()
    yield totals
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().nextJobId())
    )
    # The status store evicts skipped stages first, and executed stages only once they are old.
    for stage in filter(
        tracker.getStageInfo, {n for job in jobs if job for n in job.stageIds}
    ):
        metrics = context.statusStore().lastStageAttempt(stage)
        totals.update(
            read=metrics.inputRecords(), shuffled=metrics.shuffleWriteRecords()
        )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def _sort_key(row: Sequence) -> tuple:
    # Sort by non-float columns first, so rounding errors cannot reorder rows that differ in them.
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [
        f"{round(value, 7) + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-11)
    return got == want
