"""A cuckoo filter over 128-bit keys, stored as a DataFrame with one row per shard.

A key is a uniform hash split into ``high`` and ``low`` columns. It is stored as a 15-bit tag in one
of two buckets in its shard. Either bucket can be derived from the other and the tag, so tags can be
relocated and removed without the keys. A tag that does not fit overflows to the shard's stash, so
there are no false negatives. The false positive rate is about 1 in 8,000.
"""

from __future__ import annotations

import math
import random
from array import array
from collections.abc import Callable, MutableSequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import to_ddl
from hectoscope.functions.frames import literal_frame
from hectoscope.operators.joins import lookup_join
from hectoscope.settings import parse_bytes, get_setting
from hectoscope.sources.scratch import materialize

SLOTS_PER_BUCKET = 4
INITIAL_LOAD, HIGHEST_LOAD = 0.5, 0.9

_NUM_TAGS = 2**15 - 1
_TAG_MULTIPLIER = 0x5BD1E995
_MAX_EVICTIONS = 200
_COLUMNS = {"shard": "bigint", "slots": "array<smallint>", "stash": "array<bigint>"}


@dataclass(frozen=True)
class CuckooFilter:
    """An approximate membership filter that supports inserts and deletes."""

    shards: DataFrame
    n_shards: int
    bucket_bits: int
    n_keys: int

    @classmethod
    def of(cls, keys: DataFrame, bucket_bits: int = 10) -> CuckooFilter:
        """Build a half-full filter from distinct ``keys``, ``2**bucket_bits`` buckets per shard."""
        keys_per_shard = (SLOTS_PER_BUCKET << bucket_bits) * INITIAL_LOAD
        n_shards = max(math.ceil(keys.count() / keys_per_shard), 1)
        empty = cls(
            literal_frame(keys.sparkSession, [], **_COLUMNS), n_shards, bucket_bits, 0
        )
        return empty.changed(keys.withColumn("change", F.lit(1)))

    def has_room_for(self, n_keys: int) -> bool:
        """Return whether a total of ``n_keys`` keys stays within the maximum load factor."""
        return n_keys <= HIGHEST_LOAD * self.n_shards * (
            SLOTS_PER_BUCKET << self.bucket_bits
        )

    def changed(self, keys: DataFrame) -> CuckooFilter:
        """Return a new filter with keys inserted where ``change`` is 1 and deleted where it is -1.

        Only delete keys that were previously inserted; deleting any other key could remove the tag
        of a colliding key.
        """
        bucket_bits = self.bucket_bits

        def apply(key: tuple, stored: pa.Table, changes: pa.Table) -> pa.Table:
            shard = _Shard(
                bucket_bits, *stored["slots"].to_pylist(), *stored["stash"].to_pylist()
            )
            columns = (
                changes[name].to_pylist() for name in ("change", "bucket", "tag")
            )
            for change, bucket, tag in sorted(zip(*columns)):
                (shard.insert if change > 0 else shard.delete)(bucket, tag)
            slots = pa.array([shard.slots], pa.list_(pa.int16()))
            stash = pa.array([shard.stash], pa.list_(pa.int64()))
            return pa.table({"shard": [key[0].as_py()], "slots": slots, "stash": stash})

        changes = keys.select(*self._address(), "change").groupBy("shard")
        shards = (
            self.shards.groupBy("shard")
            .cogroup(changes)
            .applyInArrow(apply, to_ddl(_COLUMNS))
        )
        net_change = keys.selectExpr("nvl(sum(change), 0)").first()[0]
        return replace(
            self, shards=materialize(shards), n_keys=self.n_keys + net_change
        )

    def matches(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter.

        A filter within the broadcast limit is probed without a shuffle. Otherwise the rows are
        shuffled by shard, and shards with hot keys are replicated across multiple tasks.
        """
        alt_bucket = f"(bucket ^ shiftright(tag * {_TAG_MULTIPLIER}L, 8) % {2**self.bucket_bits})"
        conditions = [
            f"slots[int({bucket}) * {SLOTS_PER_BUCKET} + {slot}] = tag"
            for bucket in ("bucket", alt_bucket)
            for slot in range(SLOTS_PER_BUCKET)
        ]
        conditions.append(
            f"array_contains(stash, shiftleft(least(bucket, {alt_bucket}), 16) + tag)"
        )
        probes = lookup_join(
            df.select("*", *self._address()), self.shards, ["shard"], "inner"
        )
        return probes.filter(" OR ".join(conditions)).select(*df.columns)

    def local_probe(self) -> Callable[[int, int], bool] | None:
        """Return a serializable ``(high, low)`` predicate equivalent to :meth:`matches`.

        Returns None if the filter exceeds ``maxArrowGroupBytes`` or its maximum load factor.
        """
        n_bytes = 2 * self.n_shards * (SLOTS_PER_BUCKET << self.bucket_bits)
        max_bytes = parse_bytes(
            get_setting(self.shards.sparkSession, "maxArrowGroupBytes")
        )
        if n_bytes > max_bytes or not self.has_room_for(self.n_keys):
            return None
        shards = [_Shard(self.bucket_bits)] * self.n_shards
        for shard_id, slots, stash in zip(*self.shards.toArrow().columns):
            tags = array("h", slots.values.to_numpy().tobytes())
            shards[shard_id.as_py()] = _Shard(self.bucket_bits, tags, stash.as_py())

        def probe(high: int, low: int) -> bool:
            shard = shards[high % len(shards)]
            return shard.holds(low % shard.n_buckets, (low >> 32) % _NUM_TAGS + 1)

        return probe

    def _address(self) -> list[Column]:
        return [
            F.pmod("high", F.lit(self.n_shards)).alias("shard"),
            F.pmod("low", F.lit(2**self.bucket_bits)).alias("bucket"),
            (F.pmod(F.shiftright("low", 32), F.lit(_NUM_TAGS)) + 1).alias("tag"),
        ]


class _Shard:
    """An in-memory shard of the filter. Empty slots are stored as 0."""

    def __init__(
        self,
        bucket_bits: int,
        slots: MutableSequence[int] | None = None,
        stash: list | None = None,
    ):
        self.n_buckets = 2**bucket_bits
        self.slots = slots or [0] * (self.n_buckets * SLOTS_PER_BUCKET)
        self.stash = stash or []
        self._random = random.Random(0)

    def holds(self, bucket: int, tag: int) -> bool:
        return (
            self._find(bucket, tag, tag) is not None
            or self._stashed(bucket, tag) in self.stash
        )

    def insert(self, bucket: int, tag: int) -> None:
        for _ in range(_MAX_EVICTIONS):
            free_slot = self._find(bucket, tag, 0)
            if free_slot is not None:
                self.slots[free_slot] = tag
                return
            victim = bucket * SLOTS_PER_BUCKET + self._random.randrange(
                SLOTS_PER_BUCKET
            )
            tag, self.slots[victim] = self.slots[victim], tag
            bucket = self._other(bucket, tag)
        self.stash.append(self._stashed(bucket, tag))

    def delete(self, bucket: int, tag: int) -> None:
        slot = self._find(bucket, tag, tag)
        if slot is None:
            self.stash.remove(self._stashed(bucket, tag))
        else:
            self.slots[slot] = 0

    def _find(self, bucket: int, tag: int, value: int) -> int | None:
        for start in (
            bucket * SLOTS_PER_BUCKET,
            self._other(bucket, tag) * SLOTS_PER_BUCKET,
        ):
            if value in self.slots[start : start + SLOTS_PER_BUCKET]:
                return self.slots.index(value, start)
        return None

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * _TAG_MULTIPLIER >> 8) % self.n_buckets

    def _stashed(self, bucket: int, tag: int) -> int:
        return (min(bucket, self._other(bucket, tag)) << 16) + tag
