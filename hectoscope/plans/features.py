"""Customer-month feature tables for the growth models.

A semester (``sem``) is six rows of a customer's history. Months without sales have no row, so a
semester can span more than six months, except in :func:`calendar_feature_table`.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.periods import is_valid_month
from hectoscope.operators.panel import Panel
from hectoscope.operators.profiler import Profiler
from hectoscope.operators.quality import count_duplicate_keys
from hectoscope.plans.datasets import BEER, NON_ALCOHOLIC, read_sales
from hectoscope.plans.enrichment import Dimensions
from hectoscope.session import run_in_parallel
from hectoscope.sizing import repartition_small_table
from hectoscope.sources.commits import new_result
from hectoscope.sources.scratch import materialize, write_parquet
from hectoscope.sources.staging import Source

logger = logging.getLogger(__name__)

CUSTOMER_PANEL = Panel(("id_cliente",), "id_periodo")
# Customer ID comes first because Spark sorts fastest when the leading key has high cardinality.
FAMILY_PANEL = Panel(("id_cliente", "id_categoria", "tipo_mix"), "id_periodo")
PANEL_KEY = ("id_cliente", "id_periodo")
FEATURE_DATASET = "dataset_cervezas"

SEMESTER = 6
YEAR = 12
LAGS = 4
DEFAULT_AS_OF = 202406

MONTHLY_LAGS = tuple(f"ar_mes{i}" for i in range(LAGS))
SEMESTER_LAGS = tuple(f"ar{i}" for i in range(LAGS))
TARGET = "volumen_sem_dif6_fut"

FEATURES = (
    "volumen",
    "volumen_sem",
    "volumen_sem_ar1",
    "volumen_sem_ar2",
    "volumen_sem_fut",
    "volumen_dif1",
    "volumen_dif1_dif12",
    "volumen_sem_dif6",
    *(name for pair in zip(MONTHLY_LAGS, SEMESTER_LAGS) for name in pair),
    TARGET,
    "compra",
    "F_12m",
    "R",
)

# These columns depend on future rows. To avoid data leakage, never use them as model inputs.
LOOK_AHEAD_COLUMNS = ("volumen_sem_fut", TARGET, "R")

_PURCHASE_FLAG_EXPR = "if(volumen > 0 AND NOT isnan(volumen), 1L, 0L) AS compra"


def with_features(volumes: DataFrame, panel: Panel = CUSTOMER_PANEL) -> DataFrame:
    """Add the remaining :data:`FEATURES` columns to a panel of net ``volumen``.

    ``volumen_sem`` is the trailing semester's volume, ``_ar1`` and ``_ar2`` lag it by one and two
    semesters, and ``_fut`` leads it by one. ``_dif<k>`` is a difference over k rows. ``ar_mes<i>``
    and ``ar<i>`` are lags of the monthly and semester differences. The target is the next
    semester's volume minus the current semester's. ``compra`` flags a net purchase and ``F_12m``
    counts purchases over 12 rows. ``R`` is not recency: it counts the purchases from the latest one
    to the end of the history, and defaults to 12 after more than 12 rows without a purchase.
    """
    purchases = repartition_small_table(volumes, *panel.entity).selectExpr(
        "*", _PURCHASE_FLAG_EXPR
    )
    totals = purchases.withColumns(
        {
            "volumen_sem": panel.rolling_sum("volumen", SEMESTER),
            "volumen_dif1": panel.diff("volumen"),
            "F_12m": panel.rolling_sum("compra", YEAR),
            "remaining": F.when(F.expr("compra = 1"), panel.remaining_sum("compra")),
        }
    )
    differences = totals.withColumns(
        {
            "volumen_sem_ar1": panel.shift("volumen_sem", SEMESTER),
            "volumen_sem_ar2": panel.shift("volumen_sem", YEAR),
            "volumen_sem_fut": panel.shift("volumen_sem", -SEMESTER),
            "volumen_dif1_dif12": panel.diff("volumen_dif1", YEAR),
            "R": F.coalesce(panel.forward_fill("remaining", YEAR), F.lit(YEAR)),
        }
    ).selectExpr(
        "*",
        "volumen_sem - volumen_sem_ar1 AS volumen_sem_dif6",
        f"volumen_sem_fut - volumen_sem AS {TARGET}",
    )
    lagged = differences.withColumns(
        panel.lag_bank("volumen_dif1_dif12", "ar_mes", LAGS)
        | panel.lag_bank("volumen_sem_dif6", "ar", LAGS, step=SEMESTER)
    )
    return lagged.select(*panel.entity, panel.period, *FEATURES)


def target_known_at() -> Column:
    """Return ``known_at``, the last period needed to compute each row's target."""
    return CUSTOMER_PANEL.shift("id_periodo", -SEMESTER).alias("known_at")


def customer_volumes(sales: DataFrame) -> DataFrame:
    """Compute net beer ``volumen`` per customer and period code."""
    return CUSTOMER_PANEL.totals(
        sales.filter(f"id_categoria = {BEER}"), "liq_um", "volumen"
    )


def beer_panel(
    spark: SparkSession, source: Source, as_of: int | None = None
) -> DataFrame:
    """Build the beer features per customer and period, using only sales up to ``as_of`` if set."""
    sales = read_sales(spark, source)
    sales_as_of = sales if as_of is None else sales.filter(F.col("id_periodo") <= as_of)
    return with_features(customer_volumes(sales_as_of))


def beer_months(spark: SparkSession, source: Source) -> DataFrame:
    """Compute net beer ``volumen`` per customer and month, excluding invalid period codes."""
    return customer_volumes(
        read_sales(spark, source).filter(is_valid_month("id_periodo"))
    )


def build_feature_table(spark: SparkSession, source: Source) -> DataFrame:
    """Build the feature table for a source without writing it."""
    return Dimensions.read(spark, source).attach_to_panel(beer_panel(spark, source))


def count_duplicate_rows(df: DataFrame) -> int:
    """Count the rows with a duplicate customer-period key, excluding each first occurrence."""
    return count_duplicate_keys(df.select(*PANEL_KEY), PANEL_KEY).first().duplicates


def check_features(profiler: Profiler) -> DataFrame:
    """Profile the feature table's columns and add its duplicate count to every result row."""
    column_profile, duplicate_count = run_in_parallel(
        profiler.spark,
        [
            profiler.column_review,
            lambda: count_duplicate_rows(profiler.datasets[FEATURE_DATASET]),
        ],
    )
    feature_profile = column_profile.filter(F.col("dataset") == FEATURE_DATASET).drop(
        "position"
    )
    return feature_profile.withColumn(
        "duplicate_keys", F.lit(duplicate_count).cast("bigint")
    )


def feature_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build and write the beer feature table: volumes, lags, purchases, target and dimensions.

    The table is written to ``features``. Duplicate dimension keys cause row fan-out. The duplicate
    rows are kept; their counts per customer and period go to ``surplus`` and the total is logged.
    """
    with new_result(spark, output, "feature_table") as result_dir:
        table = write_parquet(
            build_feature_table(spark, source), f"{result_dir}/features"
        )
        counts_by_key = table.groupBy(*PANEL_KEY).agg(
            F.expr("count(*) - 1 AS surplus_rows")
        )
        duplicate_keys = write_parquet(
            counts_by_key.filter("surplus_rows > 0"), f"{result_dir}/surplus"
        )
    if duplicate_count := duplicate_keys.agg(F.sum("surplus_rows")).first()[0]:
        logger.warning(
            "the feature table has %d surplus rows on %s", duplicate_count, PANEL_KEY
        )
    return table


def feature_table_check(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the feature table: types, missing values, numeric summaries and duplicate keys."""
    profiler = Profiler(
        {FEATURE_DATASET: materialize(build_feature_table(spark, source))}
    )
    return check_features(profiler).drop("dataset")


def family_panel_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build the features per category, customer and product family, without dimension attributes."""
    sales = read_sales(spark, source, BEER, NON_ALCOHOLIC)
    features = with_features(
        FAMILY_PANEL.totals(sales, "liq_um", "volumen"), FAMILY_PANEL
    )
    return features.select(
        "id_categoria", "id_cliente", "tipo_mix", "id_periodo", *FEATURES
    )


def scoring_snapshot(
    spark: SparkSession, source: Source, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each beer customer's latest point-in-time features for the month ``as_of``."""
    features = beer_panel(spark, source, as_of).drop(*LOOK_AHEAD_COLUMNS)
    return (
        features.withColumn("latest", CUSTOMER_PANEL.is_latest())
        .filter("latest")
        .drop("latest")
    )


def recency_months(spark: SparkSession, source: Source) -> DataFrame:
    """Compute calendar months since the last beer purchase per customer-month, capped at 12."""
    purchases = beer_months(spark, source).selectExpr("*", _PURCHASE_FLAG_EXPR)
    return CUSTOMER_PANEL.with_months_since(purchases, "compra", YEAR, "recency_months")


def dense_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Fill each beer customer's missing months with zero volume, giving one row per month."""
    return CUSTOMER_PANEL.densify(
        repartition_small_table(beer_months(spark, source), "id_cliente"), "volumen"
    )


def panel_gap_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the gaps in each beer customer's monthly history.

    ``n_stretched`` counts the rows whose six-row semester window spans more than six months.
    """
    return CUSTOMER_PANEL.gaps(beer_months(spark, source), SEMESTER)


def calendar_feature_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build and write a training-ready feature table based on calendar months.

    It has exactly one row per customer and month, true recency instead of ``R``, and no look-ahead
    columns except the target. The previous table is replaced only after key uniqueness is verified.
    """
    features = with_features(dense_panel(spark, source)).drop("volumen_sem_fut", "R")
    features = CUSTOMER_PANEL.with_months_since(
        features, "compra", YEAR, "recency_months"
    )
    enriched = Dimensions.read(spark, source).deduplicated().attach_to_panel(features)
    with new_result(spark, output, "calendar_feature_table") as result_dir:
        table = write_parquet(enriched, result_dir)
        if duplicate_count := count_duplicate_rows(table):
            raise RuntimeError(
                f"{duplicate_count} rows repeat a {PANEL_KEY}; the table was not replaced"
            )
    return table
