"""Tuning settings, read from the Spark session so that they can be set with ``--conf``."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

PREFIX = "spark.hectoscope."

DEFAULTS = {
    # Maximum stored table size for which each group may be sorted by a single task.
    "maxSortBytes": "4m",
    # Maximum size of a group passed to Python at once; processing uses a few times as much memory.
    "maxArrowGroupBytes": "64m",
    # Row count above which a join key is treated as skewed and split across multiple tasks.
    "maxRowsPerKey": "250000",
    # Maximum number of keys to broadcast to avoid shuffling a stored table.
    "maxBroadcastKeys": "2000000",
    # Number of independent Spark actions that a report runs concurrently.
    "concurrentActions": "8",
    # Number of change sets a stored table accumulates before compaction or a full rewrite.
    "changeSetsBeforeRewrite": "12",
    # Maximum input size per micro-batch; a batch always reads at least one file.
    "stream.maxBytesPerBatch": "256g",
    # Micro-batch trigger interval, such as "5 minutes". If empty, a stream stops once caught up.
    "stream.interval": "",
}

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}


def get_setting(spark: SparkSession, name: str) -> str:
    """Return a setting from the session config, falling back to :data:`DEFAULTS`."""
    return spark.conf.get(PREFIX + name, DEFAULTS[name])


def parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as ``10MB``, ``512k`` or ``-1``, into bytes."""
    match = re.fullmatch(r"(-?\d+)([kmgt]?)b?", size.strip().lower())
    if match is None:
        raise ValueError(f"not a size in bytes: {size!r}")
    return int(match[1]) * _BYTE_UNITS[match[2]]
