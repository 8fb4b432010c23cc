"""Size checks for choosing between small-table and large-table execution plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hectoscope.functions.columns import quoted
from hectoscope.settings import parse_bytes, get_setting

# Spark's estimate defaults to exabytes when a table's size is unknown.
_UNKNOWN_SIZE = 2**60

# Minimum input per task for compute-heavy work, and the size at which Spark adds a task itself.
_MIN_BYTES_PER_TASK = 64 * 2**10
_TARGET_BYTES_PER_CORE = 4 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without executing it.

    For a table, this is its size in storage. Filters and aggregates are assumed to keep every row
    and joins to multiply row counts, so it tends to overestimate unless ``df`` explodes arrays.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def stored_bytes(df: DataFrame) -> int | None:
    """Return a table's size in storage, or ``None`` if unknown (e.g. for a database table)."""
    size = estimated_bytes(df)
    return size if size < _UNKNOWN_SIZE else None


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes."""
    return parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within :func:`broadcast_limit`."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def fits_task(df: DataFrame) -> bool:
    """Return whether ``df``, and therefore any group in it, is small enough to sort in one task."""
    return estimated_bytes(df) <= parse_bytes(
        get_setting(df.sparkSession, "maxSortBytes")
    )


def repartition_small_table(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small table by ``keys`` to parallelize expensive per-row work.

    Spark sizes tasks by bytes, so a few megabytes would run in one task regardless of compute
    cost. A large table already saturates the cluster and is returned unchanged.
    """
    size = estimated_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if size > cores * _TARGET_BYTES_PER_CORE:
        return df
    return df.repartition(
        min(cores, 2 + size // _MIN_BYTES_PER_TASK), *map(quoted, keys)
    )
