"""Schema-driven data-quality checks for any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.columns import quoted
from hectoscope.functions.frames import Datasets, literal_rows, union_with_label
from hectoscope.functions.numeric import nan_to_null, percent
from hectoscope.operators.joins import lookup_join
from hectoscope.operators.ranking import top_k
from hectoscope.operators.rows import normalize_for_comparison, row_hash
from hectoscope.sources.scratch import materialize


def non_null_counts(datasets: Datasets) -> DataFrame:
    """Return ``position``, ``dtype``, ``n_rows`` and ``non_null`` per dataset and column.

    NaN counts as missing. Each dataset is scanned once and only the counts are shuffled.
    """

    def count_non_nulls(df: DataFrame) -> DataFrame:
        count_exprs = ", ".join(f"count({quoted(name)})" for name in df.columns)
        totals_df = nan_to_null(df).selectExpr(
            "count(*) AS n_rows", f"array({count_exprs}) AS counts"
        )
        fields = [
            (name, i, dtype) for i, (name, dtype) in enumerate(df.dtypes, start=1)
        ]
        metadata_cols = F.inline(
            literal_rows(fields, col="string", position="int", dtype="string")
        )
        return totals_df.select("*", metadata_cols).selectExpr(
            "col", "position", "dtype", "n_rows", "counts[position - 1] AS non_null"
        )

    return union_with_label(
        {dataset: count_non_nulls(df) for dataset, df in datasets.items()}
    )


def dictionary(totals_df: DataFrame) -> DataFrame:
    """Return each column's data type, distinct count and missing percentage from column totals."""
    return totals_df.selectExpr("*", "n_rows - non_null AS missing").select(
        *["dataset", "col", "dtype", "n_rows", "nunique"],
        percent("missing", "n_rows").alias("null_pct"),
    )


def most_missing(counts_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` columns with the highest missing fraction (0 to 1) in each dataset."""
    fractions_df = counts_df.filter("n_rows > 0").selectExpr(
        "dataset", "col", "(n_rows - non_null) / n_rows AS null_pct"
    )
    top_df = top_k(fractions_df, ["dataset"], [F.desc("null_pct"), "col"], k)
    return top_df.select("dataset", "rank", "col", "null_pct")


def check_non_negative(
    df: DataFrame, col_name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the negative count, min and max per group for a column that should be non-negative."""
    return (
        nan_to_null(df)
        .groupBy(*map(quoted, by))
        .agg(
            F.expr(f"count_if({quoted(col_name)} < 0) AS n_negative"),
            F.min(quoted(col_name)).alias(f"min_{col_name}"),
            F.max(quoted(col_name)).alias(f"max_{col_name}"),
        )
    )


def count_duplicate_keys(
    df: DataFrame, key: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count uniqueness violations of ``key`` per group. Nulls compare equal; NaN counts as null.

    ``duplicates`` counts rows after the first for each key, ``repeated_keys`` counts keys with
    multiple rows, and ``conflicting_keys`` counts keys whose rows differ in a non-key column.
    """
    full_key = [*key, *by]
    # Comparing row hashes allows a hash aggregate; comparing full rows would require a sort.
    non_key_hash = row_hash([name for name in df.columns if name not in full_key])
    return (
        normalize_for_comparison(df)
        .groupBy(*map(quoted, full_key))
        .agg(
            F.count("*").alias("_rows"),
            (F.min(non_key_hash) != F.max(non_key_hash)).alias("_differ"),
        )
        .groupBy(*map(quoted, by))
        .agg(
            F.expr("coalesce(sum(_rows), 0) AS n_rows"),
            F.expr("coalesce(sum(_rows - 1), 0) AS duplicates"),
            F.expr("count_if(_rows > 1) AS repeated_keys"),
            F.expr("count_if(_differ) AS conflicting_keys"),
        )
    )


def flag_duplicates(
    df: DataFrame, key: Sequence[str], row_key: str, flag: str
) -> DataFrame:
    """Add a ``flag`` column that is true if a row with the same key has a lower ``row_key``.

    A window would sort all rows for a key in one task. Instead, duplicate keys are found by
    aggregation and joined back, which avoids shuffling the rows when there are few such keys.
    """
    key_stats_df = df.groupBy(*map(quoted, key)).agg(
        F.min(quoted(row_key)).alias("_first"), F.count("*").alias("_rows")
    )
    joined_df = lookup_join(
        df, materialize(key_stats_df.filter("_rows > 1").drop("_rows")), key
    )
    is_duplicate = F.expr(f"coalesce({quoted(row_key)} > _first, false)")
    return joined_df.withColumn(flag, is_duplicate).drop("_first")
