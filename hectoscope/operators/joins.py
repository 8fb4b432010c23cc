"""Joins between a large table and a lookup table that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import quoted, text_columns
from hectoscope.settings import get_setting
from hectoscope.sizing import broadcast_limit, fits_broadcast, stored_bytes
from hectoscope.sources.scratch import materialize

# Sampling only determines the number of salts per key. It does not affect the join result.
KEY_SAMPLE_FRACTION = 0.01
# Any key outside the top MAX_HOT_KEYS accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

# Both are relative to the broadcast threshold: the size below which a table is not worth measuring,
# and the uncompressed text size allowed for a table within the threshold.
NEGLIGIBLE_SHARE = 0.01
TYPICAL_COMPRESSION_RATIO = 10


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe left or inner join, keeping the key columns from ``df``.

    The lookup table is broadcast if it fits the session's broadcast threshold. Otherwise this uses
    a salted shuffle join: the rows of each hot key are distributed over several tasks, and only the
    lookup rows for hot keys are replicated.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup join is left or inner, not {how!r}")
    if fits_broadcast(lookup):
        return null_safe_join(df, F.broadcast(lookup), on, how)

    # Cast keys to the left side's types so that equal int and bigint values hash the same.
    dtypes = dict(df.dtypes)
    key_hash = F.expr(
        f"xxhash64({', '.join(f'try_cast({quoted(k)} AS {dtypes[k]})' for k in on)})"
    )
    hot_keys = F.broadcast(_find_hot_keys(df.select(key_hash.alias("_hash"))))

    def add_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = side.withColumn("_hash", key_hash).join(
            hot_keys, "_hash", "left"
        )
        return with_salt_counts.selectExpr(
            *map(quoted, side.columns), f"{salt_sql} AS _salt"
        )

    # Salt by input partition id: it is stable across task retries and also splits up duplicate rows.
    left = add_salt(df, "spark_partition_id() % coalesce(_ways, 1)")
    right = add_salt(lookup, "explode(sequence(0, coalesce(_ways, 1) - 1))")
    return null_safe_join(left, right, [*on, "_salt"], how).drop("_salt")


def materialize_for_size_stats(summary: DataFrame) -> DataFrame:
    """Materialize a per-group summary for accurate size statistics, unless it is broadcastable.

    Spark estimates an aggregate's size from its input, so the summary of a large table appears
    large until it is materialized.
    """
    return summary if fits_broadcast(summary) else materialize(summary)


def with_reliable_size_estimate(df: DataFrame) -> DataFrame:
    """Return a source table, copied if needed so its size estimate reflects its broadcast size.

    Database tables have no size statistics. In Parquet, long repeated strings compress so well that
    gigabytes can appear as a few megabytes. Both cases are materialized without compression.
    """
    size_bytes = stored_bytes(df)
    threshold = broadcast_limit(df.sparkSession)
    if size_bytes is not None:
        if not threshold * NEGLIGIBLE_SHARE < size_bytes <= threshold:
            return df
        length_exprs = (
            f"nvl(octet_length({quoted(name)}), 0)" for name in text_columns(df)
        )
        text_bytes = df.selectExpr(
            f"nvl(sum({' + '.join(['0L', *length_exprs])}), 0)"
        ).first()[0]
        if text_bytes <= threshold * TYPICAL_COMPRESSION_RATIO:
            return df
    return materialize(
        df, **{"compression": "none", "parquet.enable.dictionary": "false"}
    )


def join_summary(df: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each group's summary to its rows, dropping rows whose group has no summary."""
    return lookup_join(df, materialize_for_size_stats(summary), by, "inner")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe equality without skew handling, for inputs with few rows per key."""
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(on)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def _find_hot_keys(key_hashes: DataFrame) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` hot key hashes and the number of salts (``_ways``) for each.

    The result is materialized because both sides of the join must see the same hot keys.
    """
    spark = key_hashes.sparkSession
    sampled_per_task = int(get_setting(spark, "maxRowsPerKey")) * KEY_SAMPLE_FRACTION
    max_salts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sampled_counts = (
        key_hashes.sample(KEY_SAMPLE_FRACTION, seed=0).groupBy("_hash").count()
    )
    hot_keys = sampled_counts.filter(F.col("count") > sampled_per_task).orderBy(
        F.desc("count")
    )
    salt_count_sql = (
        f"int(least(ceil(count / {sampled_per_task}D), {max_salts})) AS _ways"
    )
    return materialize(hot_keys.limit(MAX_HOT_KEYS).selectExpr("_hash", salt_count_sql))
