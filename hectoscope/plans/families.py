"""Sales volume distributions by product family.

Family names are not normalised, so variants in case or whitespace appear as separate groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.periods import is_valid_month, year_of
from hectoscope.operators.density import APPROXIMATE, kernel_density_from_rows
from hectoscope.operators.joins import null_safe_join
from hectoscope.operators.outliers import box_plot_stats, with_fences
from hectoscope.operators.series import drift
from hectoscope.operators.sketches import approx_outliers
from hectoscope.operators.summary import frequency_table, modes, summarize
from hectoscope.operators.trimming import trim_outliers
from hectoscope.plans.datasets import BEER, NON_ALCOHOLIC, read_sales
from hectoscope.sources.staging import Source

FAMILY_KEYS = ("tipo_mix",)

# Density curves cover sales below this many hectolitres and extend three bandwidths past the data.
MAX_TYPICAL_VOLUME = 10.0
CURVE_MARGIN = 3.0


def family_fences(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the ``lower`` and ``upper`` IQR fences of each family's historical volumes."""
    volume_counts = frequency_table(
        _read_sales_with_family(spark, source), FAMILY_KEYS, "liq_um"
    )
    return with_fences(summarize(volume_counts, FAMILY_KEYS)).select(
        *FAMILY_KEYS, "lower", "upper"
    )


def filter_mix_range(
    spark: SparkSession,
    source: Source,
    family: str = "GASEOSAS",
    low: float = 0.0,
    high: float = MAX_TYPICAL_VOLUME,
) -> DataFrame:
    """Return one family's sales with a volume strictly between ``low`` and ``high``."""
    return _read_sales_in_volume_range(spark, source, low, high).filter(
        F.col("tipo_mix") == family
    )


def mix_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute min, max, mean, standard deviation, mode and median of positive volumes per family.

    Sales with a null family form their own group, sorted last.
    """
    volume_counts = frequency_table(
        read_sales(spark, source).filter("liq_um > 0"), FAMILY_KEYS, "liq_um"
    )
    stats = null_safe_join(
        summarize(volume_counts, FAMILY_KEYS),
        modes(volume_counts, FAMILY_KEYS),
        FAMILY_KEYS,
        "inner",
    )
    return stats.selectExpr(
        "tipo_mix",
        "min AS min_liq_um",
        "max AS max_liq_um",
        "round(mean, 2) AS avg_liq_um",
        "round(std, 2) AS stddev_liq_um",
        "mode AS mode_liq_um",
        "median AS median_liq_um",
    ).orderBy(F.asc_nulls_last("tipo_mix"))


def box_stats_by_group(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics of each family's volumes, including negative volumes."""
    volume_counts = frequency_table(
        _read_sales_with_family(spark, source), FAMILY_KEYS, "liq_um"
    )
    return box_plot_stats(
        volume_counts, summarize(volume_counts, FAMILY_KEYS), FAMILY_KEYS
    )


def kde_by_group(
    spark: SparkSession,
    source: Source,
    low: float = 0.0,
    high: float = MAX_TYPICAL_VOLUME,
) -> DataFrame:
    """Estimate the density of volumes between ``low`` and ``high`` independently per family."""
    curves = kernel_density_from_rows(
        _read_sales_in_volume_range(spark, source, low, high),
        FAMILY_KEYS,
        "liq_um",
        CURVE_MARGIN,
    )
    return curves.select(*FAMILY_KEYS, "i", "x", "density")


def approx_kde(
    spark: SparkSession,
    source: Source,
    low: float = 0.0,
    high: float = MAX_TYPICAL_VOLUME,
) -> DataFrame:
    """Approximate the volume density per family and year to within 1% of the curve's peak."""
    valid_sales = _read_sales_in_volume_range(spark, source, low, high).filter(
        is_valid_month("id_periodo")
    )
    group_keys = [*FAMILY_KEYS, "sale_year"]
    sales_with_year = valid_sales.withColumn("sale_year", year_of("id_periodo"))
    curves = kernel_density_from_rows(
        sales_with_year, group_keys, "liq_um", CURVE_MARGIN, APPROXIMATE
    )
    return curves.select(*group_keys, "i", "x", "bandwidth", "density")


def approx_iqr_outliers(
    spark: SparkSession, source: Source, rank_error: float = 0.005
) -> DataFrame:
    """Approximate quartiles and outlier counts per family and month, with a bounded rank error."""
    sales = _read_sales_with_family(spark, source).filter("id_periodo IS NOT NULL")
    return approx_outliers(sales, [*FAMILY_KEYS, "id_periodo"], "liq_um", rank_error)


def iterative_outlier_trim(spark: SparkSession, source: Source) -> DataFrame:
    """Find each family's typical range by trimming positive volumes until no outliers remain."""
    positive_sales = _read_sales_with_family(spark, source).filter("liq_um > 0")
    return trim_outliers(
        frequency_table(positive_sales, FAMILY_KEYS, "liq_um"), FAMILY_KEYS
    )


def volume_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure year-over-year drift in each family's volume distribution."""
    sales = _read_sales_with_family(spark, source, BEER, NON_ALCOHOLIC).filter(
        is_valid_month("id_periodo")
    )
    sales_with_year = sales.withColumn("sale_year", year_of("id_periodo"))
    return drift(sales_with_year, ["id_categoria", *FAMILY_KEYS], "sale_year", "liq_um")


def _read_sales_with_family(
    spark: SparkSession, source: Source, *categories: int
) -> DataFrame:
    return read_sales(spark, source, *categories).filter("tipo_mix IS NOT NULL")


def _read_sales_in_volume_range(
    spark: SparkSession, source: Source, low: float, high: float
) -> DataFrame:
    volume = F.col("liq_um")
    return _read_sales_with_family(spark, source).filter(
        (volume > low) & (volume < high)
    )
