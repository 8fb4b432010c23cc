"""Semi-join a large table against a set of keys with minimal shuffling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.columns import quoted
from hectoscope.settings import get_setting
from hectoscope.sizing import broadcast_limit, fits_broadcast

# Number of bits each key sets within a single 64-bit word of the Bloom filter.
BITS_PER_KEY = 3


def can_broadcast_keys(keys: DataFrame) -> bool:
    """Return whether ``keys`` has few enough distinct rows to broadcast."""
    max_keys = _max_broadcast_keys(keys.sparkSession)
    if not max_keys or fits_broadcast(keys):
        return max_keys > 0
    return keys.select(F.approx_count_distinct(F.xxhash64("*"))).first()[0] <= max_keys


def build_key_filter(keys: DataFrame, column: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a DataFrame to ``keys`` on the integer ``column``.

    ``keys`` should be materialized. Small key sets are broadcast. For larger ones, a bounded-size
    Bloom filter is broadcast instead, and only rows that pass it are shuffled for the exact join.
    """
    keys, n_words = keys.select(column), _max_broadcast_keys(keys.sparkSession)
    if can_broadcast_keys(keys):
        return lambda df: df.join(F.broadcast(keys.distinct()), column, "left_semi")
    if not n_words:
        return lambda df: df.join(keys, column, "left_semi")

    key_hash = f"xxhash64(bigint({quoted(column)}))"
    word_index = F.expr(f"pmod(shiftright({key_hash}, {6 * BITS_PER_KEY}), {n_words})")
    bit_positions = (
        f"int(shiftright({key_hash}, {6 * i}) & 63)" for i in range(BITS_PER_KEY)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return lambda df: df.join(bloom, might_contain, "left_semi").join(
        keys, column, "left_semi"
    )


def _max_broadcast_keys(spark: SparkSession) -> int:
    return (
        int(get_setting(spark, "maxBroadcastKeys")) if broadcast_limit(spark) > 0 else 0
    )
