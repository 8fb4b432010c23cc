"""Test lookup join semantics and skew handling for hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hectoscope.functions.frames import literal_frame
from hectoscope.operators.joins import lookup_join
from tests.support import LARGE_DATA_CONF, assert_rows, get_physical_plan, settings


def test_join_is_null_safe_and_fans_out_on_duplicate_keys(spark, any_size):
    df = literal_frame(spark, [(1,)] * 900 + [(2,), (None,)], k="int")
    lookup_rows = [(1, "a"), (1, "b"), (None, "n"), (2**40, "x")]
    lookup = literal_frame(spark, lookup_rows, k="bigint", v="string")
    matched = [(1, "a"), (1, "b")] * 900 + [(None, "n")]
    assert_rows(lookup_join(df, lookup, ["k"]), [*matched, (2, None)])
    assert_rows(lookup_join(df, lookup, ["k"], "inner"), matched)


@pytest.mark.parametrize("hot", ["0L", "bigint(null)"])
def test_identical_hot_key_rows_are_spread_across_partitions(spark, hot):
    df = spark.range(90_000, numPartitions=24).selectExpr(
        f"if(id % 3 = 0, {hot}, id) AS k"
    )
    lookup = spark.range(90_000).selectExpr("id AS k", "id AS v")
    with settings(spark, LARGE_DATA_CONF | {"spark.hectoscope.maxRowsPerKey": "1000"}):
        joined = lookup_join(df, lookup, ["k"])
        partition_sizes = [
            n for _, n in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 20_000


def test_lookup_is_broadcast_only_within_threshold(spark):
    df = spark.range(10)
    lookup = spark.range(1000).selectExpr("id", "id AS wanted")
    assert "SortMergeJoin" not in get_physical_plan(lookup_join(df, lookup, ["id"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "SortMergeJoin" in get_physical_plan(lookup_join(df, lookup, ["id"]))


def test_rejects_join_types_that_would_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="left or inner"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")
