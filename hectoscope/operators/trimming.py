"""Iterative removal of interquartile range (IQR) outliers until none remain.

The remaining values always form a contiguous range of the sorted group, so the values are sorted
once and each iteration only narrows the bounds of that range.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import to_ddl, quoted
from hectoscope.functions.frames import union_all
from hectoscope.operators.joins import join_summary
from hectoscope.operators.outliers import IQR_MULTIPLIER, with_fences
from hectoscope.operators.ranking import running_totals
from hectoscope.operators.summary import quantile
from hectoscope.settings import parse_bytes, get_setting
from hectoscope.sizing import fits_task
from hectoscope.sources.scratch import materialize

_RESULT_SCHEMA = {
    "n_start": "bigint",
    "n_kept": "bigint",
    "rounds": "int",
    "min_kept": "double",
    "max_kept": "double",
    "mean_kept": "double",
}


def trim_outliers(freq_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Trim each group of a materialized frequency table of finite values until no outliers remain.

    Returns the counts before and after (``n_start``, ``n_kept``), the number of iterations that
    removed values (``rounds``), and the minimum, maximum and mean of the remaining values.
    """
    freq_df = freq_df.select(*map(quoted, by), "value", "n")
    if fits_task(freq_df) or _groups_fit_in_memory(freq_df, by):
        return _trim_per_group(freq_df, by)
    return _trim_distributed(freq_df, by)


def _groups_fit_in_memory(freq_df: DataFrame, by: Sequence[str]) -> bool:
    keys = ", ".join(map(quoted, by))
    max_bytes = parse_bytes(get_setting(freq_df.sparkSession, "maxArrowGroupBytes"))
    sizes = freq_df.groupBy(*map(quoted, by)).count()
    return sizes.filter(
        f"count * (24 + octet_length(concat_ws('', {keys}))) > {max_bytes}"
    ).isEmpty()


def _trim_distributed(freq_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Trim all unconverged groups with two aggregations per iteration, materializing each result."""
    keys = list(map(quoted, by))
    ranked = materialize(running_totals(freq_df, by, ["value"]))
    active_groups = ranked.filter("n_before = 0").selectExpr(
        *keys, "0L AS start", "n_total AS size"
    )
    converged = []
    while True:
        quartiles = (
            join_summary(ranked, active_groups, by)
            .selectExpr("*", "n_before - start AS rank")
            .groupBy(*keys, "start", "size")
            .agg(
                quantile("0.25D * (size - 1)", "value", "rank", "n").alias("q1"),
                quantile("0.75D * (size - 1)", "value", "rank", "n").alias("q3"),
            )
        )
        inlier_stats = materialize(
            join_summary(ranked, with_fences(quartiles), by)
            .filter("n_before >= start AND n_before < start + size")
            .filter("value BETWEEN lower AND upper")
            .groupBy(*keys)
            .agg(
                F.expr("max(n_total) AS n_start"),
                F.expr("sum(n) AS n_kept"),
                F.lit(len(converged)).alias("rounds"),
                F.expr("min(value) AS min_kept"),
                F.expr("max(value) AS max_kept"),
                F.expr("sum(value * n) / sum(n) AS mean_kept"),
                F.expr("min(n_before) AS start"),
                F.expr("sum(n) < max(size) AS shrank"),
            )
        )
        converged.append(
            inlier_stats.filter("NOT shrank").select(*keys, *_RESULT_SCHEMA)
        )
        active_groups = inlier_stats.filter("shrank").selectExpr(
            *keys, "start", "n_kept AS size"
        )
        if active_groups.isEmpty():
            return union_all(converged)


def _trim_per_group(freq_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run all iterations for each group in a single task. Every group must fit in memory."""
    by = list(by)

    def trim_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        values = group["value"].to_numpy()
        n = group["n"].to_numpy()
        n_start, rounds = n.sum(), np.int32(0)
        while True:
            cumulative_counts = np.cumsum(n)
            positions = np.array([0.25, 0.75]) * (cumulative_counts[-1] - 1)
            lower = values[
                np.searchsorted(cumulative_counts, np.floor(positions), side="right")
            ]
            upper = values[
                np.searchsorted(cumulative_counts, np.ceil(positions), side="right")
            ]
            q1, q3 = lower + (upper - lower) * (positions % 1)
            margin = IQR_MULTIPLIER * (q3 - q1)
            is_outlier = (values < q1 - margin) | (values > q3 + margin)
            if not is_outlier.any():
                break
            values = values[~is_outlier]
            n = n[~is_outlier]
            rounds = rounds + np.int32(1)
        stats = (
            n_start,
            n.sum(),
            rounds,
            values[0],
            values[-1],
            np.average(values, weights=n),
        )
        result = group.select(by).slice(0, 1)
        for name, stat in zip(_RESULT_SCHEMA, stats):
            result = result.append_column(name, pa.array(np.array([stat])))
        return result

    key_schema = {name: dtype for name, dtype in freq_df.dtypes if name in by}
    return freq_df.groupBy(*map(quoted, by)).applyInArrow(
        trim_group, to_ddl(key_schema | _RESULT_SCHEMA)
    )
