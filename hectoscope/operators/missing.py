"""Missing-value patterns and correlations. Null and NaN count as missing; empty strings do not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.frames import literal
from hectoscope.functions.numeric import nan_to_null, null_flag_sql, pack_null_flags


def count_null_patterns(df: DataFrame, dataset_col: Column) -> DataFrame:
    """Count rows as ``n_rows`` per dataset and null pattern.

    ``missing`` holds a 1 or 0 for each entry in ``columns``. ``dataset_col`` identifies each row's
    dataset, so several datasets in one table can be processed in a single pass.
    """
    col_names = sorted(df.columns)
    bitmasks = pack_null_flags(col_names)
    bitmask_cols = (bitmask.alias(name) for name, bitmask in bitmasks.items())
    packed = nan_to_null(df).select(dataset_col.alias("dataset"), *bitmask_cols)
    counts = packed.groupBy(*packed.columns).agg(F.count("*").alias("n_rows"))
    return unpack_null_patterns(counts, col_names)


def unpack_null_patterns(counts: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Unpack null bitmasks into the output schema of :func:`count_null_patterns`.

    ``counts`` holds ``n_rows`` grouped by ``dataset`` and the packed null flags of ``col_names``.
    """
    flag_sql = null_flag_sql(pack_null_flags(col_names), "i")
    return counts.select(
        "dataset",
        literal(col_names, "array<string>").alias("columns"),
        F.expr(
            f"transform(sequence(0, {len(col_names) - 1}), i -> {flag_sql}) AS missing"
        ),
        "n_rows",
    )


def missing_patterns(patterns: DataFrame) -> DataFrame:
    """Return each pattern's comma-separated missing columns and its share of the dataset's rows."""
    # Safe to broadcast: one row per dataset.
    row_counts = F.broadcast(
        patterns.groupBy("dataset").agg(F.sum("n_rows").alias("total"))
    )
    with_missing_cols = patterns.selectExpr(
        "*", "filter(columns, (name, i) -> missing[i] = 1) AS absent"
    )
    return with_missing_cols.join(row_counts, "dataset").selectExpr(
        "dataset",
        "array_join(absent, ',') AS pattern",
        "size(absent) AS n_missing_columns",
        "n_rows",
        "n_rows / total AS share",
    )


def missing_correlations(patterns: DataFrame) -> DataFrame:
    """Compute pairwise nullity correlations for columns missing in some rows but not all."""
    pairs = (
        patterns.selectExpr("*", "posexplode(columns) AS (a, col_a)")
        .selectExpr("*", "posexplode(columns) AS (b, col_b)")
        .filter("a < b")
    )
    counts = pairs.groupBy("dataset", "col_a", "col_b").agg(
        F.expr("double(sum(n_rows)) AS n"),
        F.expr("double(sum(n_rows * missing[a])) AS n_a"),
        F.expr("double(sum(n_rows * missing[b])) AS n_b"),
        F.expr("sum(n_rows * missing[a] * missing[b]) AS n_both"),
    )
    return counts.filter("0 < n_a AND n_a < n AND 0 < n_b AND n_b < n").selectExpr(
        "dataset",
        "col_a",
        "col_b",
        "n_both",
        "(n * n_both - n_a * n_b) / sqrt(n_a * (n - n_a) * (n_b * (n - n_b))) AS correlation",
    )
