"""Dataset profiling jobs that produce the full report or individual sections as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.columns import (
    get_columns_by_family,
    numeric_columns,
    text_columns,
)
from hectoscope.functions.frames import select_columns, union_with_label
from hectoscope.functions.numeric import finite
from hectoscope.functions.periods import first_day
from hectoscope.operators.contingency import (
    associations,
    get_categorical_columns,
    interactions,
)
from hectoscope.operators.correlation import correlations
from hectoscope.operators.frequencies import column_totals, value_counts
from hectoscope.operators.missing import (
    missing_correlations,
    missing_patterns,
    count_null_patterns,
)
from hectoscope.operators.profiler import Profiler
from hectoscope.operators.sketches import approx_heavy_hitters
from hectoscope.operators.temporal import describe_times
from hectoscope.operators.text import text_lengths, top_tokens, variant_spellings
from hectoscope.plans.datasets import (
    BEER,
    NON_ALCOHOLIC,
    dataset_profiler,
    read_sales,
    read_sales_datasets,
)
from hectoscope.plans.enrichment import (
    ENRICHED_DATASETS,
    enrich_sales,
    enriched_monthly_dataset,
)
from hectoscope.session import run_in_parallel
from hectoscope.sources.reports import publish_report
from hectoscope.sources.scratch import cleans_up, materialize
from hectoscope.sources.staging import (
    CUSTOMERS,
    DELIVERIES,
    DISTRICTS,
    INDICATORS,
    ROW_KEY,
    SALES,
    SCHEMAS,
    Source,
    read_raw_table,
    read_table,
)

CONTEXT_MEASURES = (*list(SCHEMAS[DISTRICTS])[1:], *list(SCHEMAS[INDICATORS])[1:])


@cleans_up
def profile_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tables: Sequence[str] = (),
    row_key: str | None = None,
) -> DataFrame:
    """Build and save the full profile of each of the five datasets, and return the overview.

    ``tables`` selects source tables to profile instead of the five default datasets. ``row_key``
    names a column that serves only as their row identifier.
    """
    sections = dataset_profiler(spark, source, tables, row_key).profile_sections()
    return publish_report(spark, sections, output, "profile_report").read("overview")


def profile_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows, columns, missing cells and duplicate rows in each dataset."""
    return dataset_profiler(spark, source).overview()


def profile_numeric(spark: SparkSession, source: Source) -> DataFrame:
    """Compute extended statistics for every numeric column of the five datasets."""
    return dataset_profiler(spark, source).only_numeric().numeric()


def profile_frequencies(spark: SparkSession, source: Source) -> DataFrame:
    """List each column's ten most frequent values, plus the ten smallest and largest if numeric."""
    return dataset_profiler(spark, source).frequencies()


def profile_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Flag constant, unique, high-cardinality, missing, zero, skewed and correlated columns."""
    return dataset_profiler(spark, source).alerts()


def profile_text_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Compute string length statistics for every text column."""
    return text_lengths(_text_value_counts(spark, source))


def profile_text_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """List the ten most frequent words and characters in every text column."""
    return top_tokens(_text_value_counts(spark, source))


def spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """List spelling variants of a family, segment or channel alongside the canonical spelling."""
    return variant_spellings(_text_value_counts(spark, source))


def profile_correlations(
    spark: SparkSession, source: Source, category: int = BEER
) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations for the enriched monthly sales."""
    return correlations(enriched_monthly_dataset(spark, source, category))


def profile_associations(
    spark: SparkSession, source: Source, category: int = BEER
) -> DataFrame:
    """Compute Cramer's V of each categorical column against the rest in enriched monthly sales."""
    monthly_df = materialize(enriched_monthly_dataset(spark, source, category))
    numeric_cols = numeric_columns(monthly_df)
    min_max_df = monthly_df.agg(
        *(F.array(F.min(finite(c)), F.max(finite(c))) for c in numeric_cols)
    )
    text_stats_df = column_totals(
        value_counts({"monthly": monthly_df.select(text_columns(monthly_df))})
    )
    ranges, cardinalities = run_in_parallel(
        spark, [min_max_df.first, text_stats_df.select("col", "nunique").collect]
    )
    return associations(
        monthly_df,
        get_categorical_columns(dict(cardinalities)),
        dict(zip(numeric_cols, ranges)),
    )


def profile_interactions(
    spark: SparkSession, source: Source, category: int = BEER
) -> DataFrame:
    """Build a 10x10 histogram of monthly volume against each district and economic measure."""
    monthly_df = enriched_monthly_dataset(spark, source, category)
    bin_counts_df = interactions(
        monthly_df, [(name, "liq_um") for name in CONTEXT_MEASURES]
    )
    return bin_counts_df.select(F.col("col_a").alias("col"), "bin_x", "bin_y", "n")


def profile_missing_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Count the enriched sales rows for each combination of missing columns."""
    return missing_patterns(materialize(_enriched_pattern_counts(spark, source)))


def profile_missing_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise nullity correlations between the columns of the enriched sales."""
    return missing_correlations(_enriched_pattern_counts(spark, source))


def profile_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sales dataset's ten most duplicated rows and its first and last ten rows."""
    profiler = Profiler(read_sales_datasets(spark, source), ROW_KEY)
    sample_dfs = run_in_parallel(
        spark, [partial(profiler.notable_rows, name) for name in profiler.datasets]
    )
    combined_df = union_with_label(dict(zip(profiler.datasets, sample_dfs)))
    return combined_df.select("dataset", "kind", "rank", "row.*", "n")


def profile_temporal(
    spark: SparkSession, source: Source, tables: Sequence[str] = (SALES, DELIVERIES)
) -> DataFrame:
    """Compute counts, min, max, quartiles and mean for date and timestamp columns.

    Period codes, where present, are also profiled as a derived ``periodo`` date column.
    """
    raw_tables = {name: read_raw_table(spark, source, name) for name in tables}
    period_tables = {
        name: df.withColumn("periodo", first_day("id_periodo"))
        for name, df in raw_tables.items()
        if "id_periodo" in df.columns and "periodo" not in df.columns
    }
    temporal_tables = select_columns(
        raw_tables | period_tables, lambda df: get_columns_by_family(df, "temporal")
    )
    counts_df = value_counts(
        temporal_tables or {name: df.limit(0) for name, df in raw_tables.items()}
    )
    return describe_times(counts_df).withColumnRenamed("dataset", "tabla")


def approx_frequent_values(
    spark: SparkSession,
    source: Source,
    columns: Sequence[str] = ("id_cliente", "id_sku_venta", "tipo_mix"),
    min_share: float = 0.01,
    error: float = 0.002,
) -> DataFrame:
    """Find approximate heavy hitters among the customers, products and families in the sales."""
    return approx_heavy_hitters(read_sales(spark, source), columns, min_share, error)


def _enriched_pattern_counts(spark: SparkSession, source: Source) -> DataFrame:
    dataset_name = F.when(F.col("id_categoria") == BEER, ENRICHED_DATASETS[BEER])
    dataset_name = dataset_name.otherwise(ENRICHED_DATASETS[NON_ALCOHOLIC])
    return count_null_patterns(enrich_sales(spark, source).drop(ROW_KEY), dataset_name)


def _text_value_counts(spark: SparkSession, source: Source) -> DataFrame:
    customers = {"clientes": read_table(spark, source, CUSTOMERS)}
    datasets = customers | read_sales_datasets(spark, source)
    return value_counts(select_columns(datasets, text_columns))
