"""Univariate analysis of numeric columns: descriptive statistics, outliers and chart data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.columns import (
    MAX_CHARTED_COLUMNS,
    charted_columns,
    numeric_columns,
)
from hectoscope.functions.frames import (
    Datasets,
    select_columns,
    union_with_label,
    union_all,
)
from hectoscope.operators import density
from hectoscope.operators.frequencies import COLUMN_KEY, unpivot_numeric_columns
from hectoscope.operators.profiler import MAX_OUTLIERS, Charts, Profiler
from hectoscope.operators.quality import non_null_counts
from hectoscope.operators.summary import shape_moments
from hectoscope.plans.datasets import dataset_profiler, read_datasets
from hectoscope.session import run_in_parallel
from hectoscope.sources.commits import new_result
from hectoscope.sources.reports import FORMAT_OPTIONS, Report, publish_report
from hectoscope.sources.scratch import cleans_up, materialize
from hectoscope.sources.staging import DISTRICTS, INDICATORS, SALES, Source, read_table

CHARTED_TABLES = (DISTRICTS, INDICATORS, SALES)
VOLUME_COLUMNS = ("liq_um",)


def describe_numeric(spark: SparkSession, source: Source) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for every numeric column."""
    return (
        dataset_profiler(spark, source)
        .only_numeric()
        .description()
        .drop("skew", "kurtosis")
    )


def skew_kurtosis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the bias-corrected skewness and excess kurtosis of every numeric column."""
    numeric_datasets = select_columns(read_datasets(spark, source), numeric_columns)
    return union_with_label(
        {name: shape_moments(df) for name, df in numeric_datasets.items()}
    )


def iqr_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values outside the IQR fences in every numeric column."""
    return dataset_profiler(spark, source).only_numeric().outliers()


def outlier_rows(
    spark: SparkSession, source: Source, budget: int = MAX_OUTLIERS
) -> DataFrame:
    """Return the first outliers of each numeric column, limited to about ``budget`` per dataset."""
    return dataset_profiler(spark, source).only_numeric().outlier_rows(budget)


@cleans_up
def univariate_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tables: Sequence[str] = (),
    row_key: str | None = None,
    bins: int = density.BINS,
    max_vars: int = MAX_CHARTED_COLUMNS,
) -> DataFrame:
    """Save each dataset's summary statistics, outliers and chart data, and return the statistics.

    ``tables`` selects source tables to profile instead of the five default datasets. ``row_key``
    names a column that serves only as their row identifier. Charts use ``bins`` bins and cover the
    measures among each table's first ``max_vars`` numeric columns.
    """
    profiler = dataset_profiler(spark, source, tables, row_key).only_numeric()
    sections = profiler.description_sections() + profiler.chart_sections(
        Charts(bins, max_vars)
    )
    return publish_report(spark, sections, output, "univariate_report").read("desc")


@cleans_up
def report_sink(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    formats: Sequence[str] = tuple(FORMAT_OPTIONS),
) -> DataFrame:
    """Write the descriptive report to ``<format>/<dataset>/<section>`` folders and read it back.

    Each section is computed once for all formats. Returns the row count of each folder.
    """
    profiler = dataset_profiler(spark, source)
    names, builders = zip(*profiler.review_sections(), *profiler.description_sections())
    section_dfs = run_in_parallel(
        spark, [lambda build=build: materialize(build()) for build in builders]
    )
    with new_result(spark, output, "report_sink") as folder:
        reports = [Report(spark, f"{folder}/{fmt}", fmt) for fmt in formats]
        run_in_parallel(
            spark,
            [
                partial(report.write, *section)
                for section in zip(names, section_dfs)
                for report in reports
            ],
        )
    return union_all(
        report.contents().withColumn("format", F.lit(report.file_format))
        for report in reports
    ).select("dataset", "section", "format", "n_rows", "location")


def measure_columns(
    spark: SparkSession, source: Source, extra: Sequence[str] = ()
) -> DataFrame:
    """List the charted columns of the five datasets with their non-null counts."""
    chart_datasets = select_columns(
        read_datasets(spark, source), partial(charted_columns, extra=extra)
    )
    return non_null_counts(chart_datasets).drop("position")


def histogram(
    spark: SparkSession,
    source: Source,
    extra: Sequence[str] = VOLUME_COLUMNS,
    bins: int = density.BINS,
) -> DataFrame:
    """Compute an equal-width histogram for each measure and each column in ``extra``."""
    unpivoted_df = unpivot_numeric_columns(_read_charted_measures(spark, source, extra))
    return _rename_dataset_column(density.histogram(unpivoted_df, COLUMN_KEY, bins))


def kde(
    spark: SparkSession,
    source: Source,
    extra: Sequence[str] = VOLUME_COLUMNS,
    bins: int = density.BINS,
) -> DataFrame:
    """Compute each measure's kernel density estimate, plus a version scaled to its histogram."""
    unpivoted_df = unpivot_numeric_columns(_read_charted_measures(spark, source, extra))
    density_df = density.kernel_density_from_rows(unpivoted_df, COLUMN_KEY, "value")
    return _rename_dataset_column(
        density.histogram_overlay(density_df, COLUMN_KEY, bins)
    )


def box_stats(
    spark: SparkSession, source: Source, extra: Sequence[str] = VOLUME_COLUMNS
) -> DataFrame:
    """Compute box plot statistics for each measure: quartiles, whiskers and outlier count."""
    return _rename_dataset_column(
        Profiler(_read_charted_measures(spark, source, extra)).boxes(
            Charts(extra=extra)
        )
    )


def _read_charted_measures(
    spark: SparkSession, source: Source, extra: Sequence[str]
) -> Datasets:
    tables = {name: read_table(spark, source, name) for name in CHARTED_TABLES}
    return select_columns(tables, partial(charted_columns, extra=extra))


def _rename_dataset_column(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("dataset", "tabla")
