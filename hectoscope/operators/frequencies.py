"""Value counts for every column of several datasets, from one scan of each.

The counts answer most of a profile: distinct and missing values, moments, quantiles, frequent
values and text statistics. Values keep their type, so large ids do not collide as doubles.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, TimestampType

from hectoscope.functions.columns import (
    NUMERIC_FAMILIES,
    numeric_columns,
    quoted,
    type_family,
)
from hectoscope.functions.frames import (
    Datasets,
    literal_rows,
    session_of,
    stacked,
    union_all,
)
from hectoscope.functions.numeric import finite
from hectoscope.operators.blocks import INFINITIES, Block, Blocks, opened
from hectoscope.operators.ranking import top_k
from hectoscope.sizing import fits_task

COLUMN_KEY = ("dataset", "col")

_DESCRIPTORS = {
    "dataset": "string",
    "col": "string",
    "position": "int",
    "dtype": "string",
    "family": "string",
}
# The columns that hold a value, and their types.
_SLOTS = {"value_text": "string", "value_integer": "bigint", "value_double": "double"}
_PRESENT = " OR ".join(f"{slot} IS NOT NULL" for slot in _SLOTS)
_NUMBER = "coalesce(value_double, double(value_integer))"


def value_counts(
    datasets: Datasets, blocks: Mapping[str, Blocks] | None = None
) -> DataFrame:
    """One row per dataset, column and distinct value, with its number of rows ``n``.

    The value is in ``value_integer``, ``value_double`` or, for any other type, ``value_text``.
    A decimal is in the last two, so that every digit counts, and a time has its microseconds since
    1970 beside its text.
    Every column also has one row without a value, which counts its null and NaN cells and may count
    0, so the columns of an empty dataset are still listed.

    Where a dataset is stored as ``blocks``, its numbers are counted from their listings.
    """
    descriptors, cells = [], []
    for dataset, df in datasets.items():
        fields, stored = dict(enumerate(df.schema, len(descriptors))), (
            blocks or {}
        ).get(dataset)
        listed = {
            i: stored.names.index(field.name)
            for i, field in fields.items()
            if stored
            and field.name in stored.names
            and "value_text" not in _slot_values(field)
        }
        if listed:
            cells.append(_listed_cells(stored, listed))
        if others := {i: field for i, field in fields.items() if i not in listed}:
            cells.append(_cells(df, others))
        for position, field in enumerate(df.schema, start=1):
            kind = field.dataType.simpleString(), type_family(field.dataType)
            descriptors.append((dataset, field.name, position, *kind))
    every_column = session_of(datasets).range(len(descriptors), numPartitions=1)
    empty = (f"{dtype}(null) AS {slot}" for slot, dtype in _SLOTS.items())
    cells.append(every_column.selectExpr("int(id) AS id", *empty, "0L AS n"))

    counts = union_all(cells).groupBy("id", *_SLOTS).agg(F.sum("n").alias("n"))
    described = counts.withColumn(
        "id", literal_rows(descriptors, **_DESCRIPTORS)[F.col("id")]
    )
    return described.select("id.*", *_SLOTS, "n")


def column_totals(counts: DataFrame) -> DataFrame:
    """Per column: ``n_rows``, ``non_null``, ``nunique``, and the finite ``min`` and ``max``."""
    numbers = counts.selectExpr("*", f"{_NUMBER} AS number")
    return numbers.groupBy(*_DESCRIPTORS).agg(
        F.sum("n").alias("n_rows"),
        F.expr(f"sum(if({_PRESENT}, n, 0)) AS non_null"),
        F.expr(f"count_if({_PRESENT}) AS nunique"),
        F.min(finite("number")).alias("min"),
        F.max(finite("number")).alias("max"),
    )


def numeric_values(counts: DataFrame) -> DataFrame:
    """The counts of the numeric columns as a frequency table."""
    numeric = counts.filter(F.col("family").isin(*NUMERIC_FAMILIES))
    return numeric.selectExpr(*COLUMN_KEY, f"{_NUMBER} AS value", "n")


def numeric_cells(datasets: Datasets) -> DataFrame:
    """Every numeric cell in the shape of a frequency table, for work that needs no shuffle."""

    def cells(df: DataFrame) -> DataFrame:
        names = numeric_columns(df)
        doubles = df.selectExpr(
            *(f"double({quoted(name)}) AS {quoted(name)}" for name in names)
        )
        return doubles.unpivot([], None, "col", "value").selectExpr("*", "1L AS n")

    return stacked({dataset: cells(df) for dataset, df in datasets.items()})


def top_values(counts: DataFrame, totals: DataFrame, k: int = 10) -> DataFrame:
    """Each column's ``k`` most common values, and the smallest and largest numbers or times.

    Ties go to the smaller value. ``share`` is taken of all the dataset's rows.
    """
    kinds = f"if({_NUMBER} IS NULL, array('common'), array('common', 'smallest', 'largest'))"
    values = counts.filter(_PRESENT)
    listed = (values if fits_task(values) else _contenders(values, k)).selectExpr(
        *COLUMN_KEY, *_SLOTS, "n", f"explode({kinds}) AS kind"
    )
    # A column's decimals have one scale, so those that share a double go by their digits.
    digits = "try_cast(replace(nvl2(value_double, value_text, null), '.', '') AS DECIMAL(38))"
    sizes = ["value_integer", "value_double", digits]
    order = [
        F.expr("if(kind = 'common', n, 0)").desc(),
        *(F.expr(f"if(kind = 'largest', {size}, 0)").desc() for size in sizes),
        *map(F.expr, [*sizes, "value_text"]),
    ]
    top = top_k(listed, [*COLUMN_KEY, "kind"], order, k)
    # One row per column, whatever the size of the data.
    n_rows = F.broadcast(totals.select(*COLUMN_KEY, "n_rows"))
    return top.join(n_rows, list(COLUMN_KEY)).selectExpr(
        *COLUMN_KEY, "kind", "rank", *_SLOTS, "n", "n / n_rows AS share"
    )


def _contenders(values: DataFrame, k: int) -> DataFrame:
    """Leave out values that cannot make any top-``k`` list, so that few have to be sorted.

    The values are dealt into ``k`` lanes. One that is worse than the best of every lane has ``k``
    ahead of it. One that occurs once can only be common if it is also among the smallest.
    """
    numbers = values.selectExpr("*", f"{_NUMBER} AS number")
    lanes = numbers.groupBy(*COLUMN_KEY, F.pmod(F.xxhash64(*_SLOTS), k)).agg(
        F.max("n").alias("often"),
        F.min("number").alias("small"),
        F.max("number").alias("large"),
    )
    bars = lanes.groupBy(*COLUMN_KEY).agg(
        F.expr(f"count(*) < {k} AS few"),
        F.expr("greatest(min(often), 2) AS often"),
        F.max("small").alias("small"),
        F.min("large").alias("large"),
    )
    # One row per column.
    checked = numbers.join(F.broadcast(bars), list(COLUMN_KEY))
    return checked.filter("few OR n >= often OR number <= small OR number >= large")


def _slot_values(field: StructField) -> dict[str, str]:
    """SQL for what a column puts in each slot that it uses."""
    value = quoted(field.name)
    family = type_family(field.dataType)
    text = {"value_text": f"string({value})"}
    if family == "integer":
        return {"value_integer": f"bigint({value})"}
    if isinstance(field.dataType, DecimalType):
        return text | {"value_double": f"double({value})"}
    if family == "fractional":
        return {"value_double": f"nanvl(double({value}), null)"}
    if isinstance(field.dataType, TimestampType):
        return text | {"value_integer": f"unix_micros({value})"}
    if family == "temporal":
        # Subtracting, unlike timestampdiff, never goes through the session's time zone.
        span = f"CAST({value} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01'"
        return text | {
            "value_integer": f"bigint(CAST({span} AS DECIMAL(19, 6)) * 1000000)"
        }
    return text


def _listed_cells(blocks: Blocks, columns: Mapping[int, int]) -> DataFrame:
    """One row per block and distinct value. ``columns`` has each id's place in the blocks."""

    def listing(block: Block, column_id: int, column: int) -> pa.RecordBatch:
        values = block.levels[column]
        n = block.totals[column]
        slot = "value_integer" if values.dtype == np.int64 else "value_double"
        if slot == "value_double":
            values = np.r_[values, INFINITIES]
            n = np.r_[n, block.n_infinite[column]]
        n = np.r_[n, len(block.codes[column]) - n.sum()]
        cells = {
            "id": np.full(len(n), column_id, np.int32),
            "value_integer": pa.nulls(len(n), pa.int64()),
            "value_double": pa.nulls(len(n), pa.float64()),
            "n": n,
        }
        cells[slot] = pa.concat_arrays([pa.array(values), cells[slot][:1]])
        return pa.record_batch(cells).filter(n > 0)

    def listings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            listing(block, *column)
            for block in opened(batches)
            for column in columns.items()
        )

    listed = blocks.table.mapInArrow(
        listings, "id int, value_integer bigint, value_double double, n bigint"
    )
    return listed.selectExpr("id", "string(null) AS value_text", *listed.columns[1:])


def _cells(df: DataFrame, fields: Mapping[int, StructField]) -> DataFrame:
    """One row per cell. Indexing an array of each type generates far less code than ``stack``."""
    columns = list(map(_slot_values, fields.values()))
    arrays = (
        f"array({', '.join(own.get(slot, f'{dtype}(null)') for own in columns)}) AS {slot}"
        for slot, dtype in _SLOTS.items()
    )
    positions = f"explode(sequence(0, {len(columns) - 1})) AS i"
    lookups = (f"get({slot}, i) AS {slot}" for slot in _SLOTS)
    numbered = df.selectExpr(*arrays).selectExpr("*", positions)
    ids = ", ".join(map(str, fields))
    return numbered.selectExpr(f"get(array({ids}), i) AS id", *lookups, "1L AS n")
