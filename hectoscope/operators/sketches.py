"""Error-bounded estimates from mergeable sketches, for when exact statistics are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import quoted
from hectoscope.functions.frames import (
    Datasets,
    literal,
    literal_frame,
    get_spark_session,
    union_with_label,
)
from hectoscope.functions.numeric import is_finite, nan_to_null
from hectoscope.functions.periods import month_number
from hectoscope.operators.outliers import with_outliers
from hectoscope.sources.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% bound is six standard errors.
HLL_BITS = 14

# Merge table-wide partial aggregates into 256 buckets first, so the final task merges at most 256
# results instead of one per input split.
MERGE_BUCKET_EXPR = "spark_partition_id() % 256 AS lane"


def approx_distinct_counts(datasets: Datasets) -> DataFrame:
    """Estimate distinct counts per dataset and column.

    ``approx_nunique`` is accurate to within 5%; ``n_rows`` and ``n_missing`` are exact.
    """

    def build_sketches(df: DataFrame) -> DataFrame:
        # Hash every value, since HLL sketches only accept integers and non-empty strings.
        hashes = [
            f"if({name} IS NULL, null, xxhash64({name}))"
            for name in map(quoted, df.columns)
        ]
        hash_cols = [f"h{i}" for i in range(len(hashes))]
        buckets = (
            nan_to_null(df)
            .selectExpr(MERGE_BUCKET_EXPR, *hashes)
            .toDF("lane", *hash_cols)
            .groupBy("lane")
        )
        return buckets.agg(
            F.count("*").alias("n"),
            literal(df.columns, "array<string>").alias("col"),
            F.array(*map(F.count, hash_cols)).alias("filled"),
            F.array(*(F.hll_sketch_agg(name, HLL_BITS) for name in hash_cols)).alias(
                "sketch"
            ),
        ).selectExpr("n", "inline(arrays_zip(col, filled, sketch))")

    column_keys = [
        (dataset, name) for dataset, df in datasets.items() for name in df.columns
    ]
    keys_df = literal_frame(
        get_spark_session(datasets), column_keys, dataset="string", col="string"
    )
    sketch_df = union_with_label(
        {dataset: build_sketches(df) for dataset, df in datasets.items()}
    )
    grouped = sketch_df.unionByName(keys_df, allowMissingColumns=True).groupBy(
        "dataset", "col"
    )
    return grouped.agg(
        F.expr("coalesce(sum(n), 0) AS n_rows"),
        F.expr("coalesce(sum(n - filled), 0) AS n_missing"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch, true)) AS approx_nunique"),
    )


def approx_rolling_distinct(
    df: DataFrame, by: Sequence[str], period_col: str, col_name: str, window_months: int
) -> DataFrame:
    """Estimate monthly and rolling distinct counts of an integer column per group.

    ``in_month`` and ``in_window`` are accurate to within 5%; ``n_rows`` is exact. Monthly sketches
    are merged over the trailing window, so the input is scanned once.
    """
    keys = list(map(quoted, by))
    monthly_df = df.groupBy(*keys, quoted(period_col)).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(quoted(col_name), HLL_BITS).alias("sketch"),
    )
    window = f"PARTITION BY {', '.join(keys)} ORDER BY month RANGE {window_months - 1} PRECEDING"
    return monthly_df.withColumn("month", month_number(period_col)).selectExpr(
        *keys,
        quoted(period_col),
        "n_rows",
        "hll_sketch_estimate(sketch) AS in_month",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window})) AS in_window",
    )


def approx_heavy_hitters(
    df: DataFrame, col_names: Sequence[str], min_support: float, error: float
) -> DataFrame:
    """Return each column's values with relative frequency at least ``min_support``, as strings.

    ``approx_rows`` is accurate to within ``error`` times the row count. Every value that reaches
    ``min_support`` is reported, and none below ``min_support - error`` is.
    """
    # A frequent-items sketch has a count error of at most 3.5 * row count / capacity. Half the
    # error budget goes to the sketch; the other half lowers the threshold to avoid false negatives.
    capacity = math.ceil(3.5 / (error / 2))
    threshold = min_support - error / 2
    max_items = math.ceil(1 / (min_support - error)) + 1
    sketches = (
        F.expr(f"approx_top_k_accumulate({quoted(name)}, {capacity}) AS s{i}")
        for i, name in enumerate(col_names)
    )
    buckets = df.selectExpr(MERGE_BUCKET_EXPR, *map(quoted, col_names)).groupBy("lane")
    buckets = buckets.agg(F.count("*").alias("n"), *sketches)
    top_k_exprs = (
        f"""transform(approx_top_k_estimate(approx_top_k_combine(s{i}, {capacity}), {max_items}),
                      top -> struct(string(top.item) AS value, top.count AS approx_rows))"""
        for i in range(len(col_names))
    )
    # Group by a constant key so an empty table, which has no sketches to merge, produces no row.
    merged_df = buckets.groupBy(F.expr("lane >= 0")).agg(
        F.sum("n").alias("n"), F.expr(f"array({', '.join(top_k_exprs)}) AS tops")
    )
    return (
        merged_df.withColumn("col", F.lit(list(col_names)))
        .selectExpr("n", "inline(arrays_zip(col, tops))")
        .selectExpr("n", "col", "inline(tops)")
        .filter(f"value IS NOT NULL AND approx_rows / n >= {threshold}D")
        .select("col", "value", "approx_rows")
    )


def approx_outliers(
    df: DataFrame, by: Sequence[str], col_name: str, rank_error: float
) -> DataFrame:
    """Estimate quartiles per group within ``rank_error`` and count the resulting outliers exactly.

    The quartiles are values that occur in the group. They are materialized before outliers are
    counted, since a different sketch merge order could produce slightly different estimates.
    """
    keys = list(map(quoted, by))
    values_df = df.filter(is_finite(col_name)).selectExpr(
        *keys, f"{quoted(col_name)} AS value", "1L AS n"
    )
    quartiles = F.percentile_approx(
        "value", [0.25, 0.5, 0.75], math.ceil(2 / rank_error)
    )
    quartiles_df = values_df.groupBy(*keys).agg(
        F.count("*").alias("count"), quartiles.alias("q")
    )
    summary_df = quartiles_df.selectExpr(
        *keys, "count", "q[0] AS q1", "q[1] AS median", "q[2] AS q3"
    )
    return with_outliers(values_df, materialize(summary_df), by).selectExpr(
        *keys, "count AS n", "q1", "median", "q3", "lower", "upper", "outliers"
    )
