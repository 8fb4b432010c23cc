"""Helpers for small literal DataFrames and collections of named datasets."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.columns import to_ddl, quoted

# DataFrames keyed by name. Operators that take multiple datasets process them in the same Spark
# jobs and identify each one by a ``dataset`` column in the result.
Datasets = Mapping[str, DataFrame]


def literal(value: Sequence | Mapping, dtype: str) -> Column:
    """Build a ``dtype`` literal from a list or map, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), dtype, {"mode": "FAILFAST"})


def literal_rows(rows: Iterable[Sequence], /, **dtypes: str) -> Column:
    """Build a literal array of structs, with field names and types taken from ``dtypes``."""
    return literal(
        [dict(zip(dtypes, row)) for row in rows], f"array<struct<{to_ddl(dtypes)}>>"
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], /, **dtypes: str
) -> DataFrame:
    """Build a small literal DataFrame that, unlike ``createDataFrame``, needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_rows(rows, **dtypes))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(results: Datasets, label_col: str = "dataset") -> DataFrame:
    """Union results with the same columns, prepending a column with each result's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in results.items()
    )


def select_columns(
    datasets: Datasets, selector: Callable[[DataFrame], Sequence[str]]
) -> Datasets:
    """Project each dataset to the columns ``selector`` returns, omitting datasets with none."""
    selected = {name: selector(df) for name, df in datasets.items()}
    return {
        name: datasets[name].select(*map(quoted, cols))
        for name, cols in selected.items()
        if cols
    }


def get_spark_session(datasets: Datasets) -> SparkSession:
    """Return the SparkSession that the datasets belong to."""
    if not datasets:
        raise ValueError("at least one dataset is needed")
    return next(iter(datasets.values())).sparkSession
