"""Year-over-year growth decomposition and product recommendations."""

from __future__ import annotations

import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.frames import union_with_label
from hectoscope.functions.numeric import finite, is_finite
from hectoscope.functions.periods import add_months, is_valid_month, year_of
from hectoscope.models.recommender import Recommender
from hectoscope.plans.datasets import BEER, NON_ALCOHOLIC, read_sales
from hectoscope.plans.features import DEFAULT_AS_OF, SEMESTER
from hectoscope.sources.commits import new_result
from hectoscope.sources.scratch import cleans_up, materialize, write_parquet
from hectoscope.sources.staging import Source

logger = logging.getLogger(__name__)

_MODEL_COLUMN_NAMES = {"id_cliente": "customer", "id_sku_venta": "product"}


def growth_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose the year-over-year volume change into customer, product and quantity effects.

    A line is a customer-product pair with sales in a given year or the previous one. Its ``effect``
    is the first match among no_customer, new_customer, lost_customer, added_product,
    dropped_product, increase, decrease and unchanged. The effects sum to both years' totals. Years
    are compared only if the category has sales in both. Differences within floating-point summation
    error count as unchanged, so row order cannot produce spurious growth.
    """
    group_keys = ["id_categoria", "sale_year"]
    line_keys = ["id_cliente", "id_sku_venta"]
    volume_aggs = [F.sum(name).alias(name) for name in ("volumen_prev", "volumen")]
    sales = read_sales(spark, source, BEER, NON_ALCOHOLIC).filter(
        is_valid_month("id_periodo")
    )
    volume = F.zeroifnull(finite("liq_um"))
    rounding_tolerance = (F.count("*") - 1) * F.sum(
        F.abs(volume) * sys.float_info.epsilon
    )
    line_volumes = (
        sales.groupBy("id_categoria", *line_keys, year_of("id_periodo").alias("y"))
        .agg(F.sum(volume).alias("volume"), rounding_tolerance.alias("rounding"))
        .withColumn("sale_year", F.expr("explode(array(y, y + 1))"))
        .groupBy(*group_keys, *line_keys)
        .agg(
            F.expr("max(if(y < sale_year, volume, null)) AS volumen_prev"),
            F.expr("max(if(y = sale_year, volume, null)) AS volumen"),
            F.sum("rounding").alias("rounding"),
        )
    )
    line_effect_expr = """CASE WHEN volumen_prev IS NULL THEN 'added_product'
                      WHEN volumen IS NULL THEN 'dropped_product'
                      WHEN volumen > volumen_prev + rounding THEN 'increase'
                      WHEN volumen < volumen_prev - rounding THEN 'decrease'
                      ELSE 'unchanged' END AS effect"""
    # This leaves at most five rows per customer, category and year, regardless of product count.
    customer_effects = line_volumes.groupBy(
        *group_keys, "id_cliente", F.expr(line_effect_expr)
    )
    customer_effects = customer_effects.agg(F.count("*").alias("n_lines"), *volume_aggs)

    def all_null_expr(column: str, *extra_keys: str) -> str:
        return f"count({column}) OVER (PARTITION BY {', '.join([*group_keys, *extra_keys])}) = 0"

    customer_effect_expr = f"""CASE WHEN id_cliente IS NULL THEN 'no_customer'
                           WHEN {all_null_expr("volumen_prev", "id_cliente")} THEN 'new_customer'
                           WHEN {all_null_expr("volumen", "id_cliente")} THEN 'lost_customer'
                           ELSE effect END"""
    by_effect = customer_effects.withColumn(
        "effect", F.expr(customer_effect_expr)
    ).groupBy(*group_keys, "effect")
    count_aggs = F.sum("n_lines").alias("n_lines"), F.count_distinct(
        "id_cliente"
    ).alias("n_customers")
    has_missing_year = F.expr(
        f"{all_null_expr('volumen_prev')} OR {all_null_expr('volumen')}"
    )
    bridge = by_effect.agg(*count_aggs, *volume_aggs).withColumn(
        "one_sided", has_missing_year
    )
    return (
        bridge.filter("NOT one_sided")
        .drop("one_sided")
        .fillna(0, ["volumen_prev", "volumen"])
    )


@cleans_up
def product_recommendations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: int = DEFAULT_AS_OF,
    per_customer: int = 5,
) -> DataFrame:
    """Recommend the products that each active customer is most likely to buy for the first time.

    Trains on purchases up to the month ``as_of``. Active customers have a purchase in the semester
    ending that month. Saves the ``model``, the saved model's ``recommendations``, and their
    ``hits`` in the following semester alongside those of a popularity baseline that recommends the
    most widely bought products.
    """
    sales = read_sales(spark, source, BEER, NON_ALCOHOLIC)
    purchases = sales.filter(
        is_valid_month("id_periodo") & is_finite("liq_um") & (F.col("liq_um") > 0)
    )
    purchases = purchases.select(*_MODEL_COLUMN_NAMES, "id_periodo").withColumnsRenamed(
        _MODEL_COLUMN_NAMES
    )
    purchases = purchases.dropna()
    period = F.col("id_periodo")
    is_recent = (F.max(period) > add_months(as_of, -SEMESTER)).alias("recent")
    interactions = materialize(
        purchases.filter(period <= as_of).groupBy("customer", "product").agg(is_recent)
    )
    active_customers = materialize(
        interactions.filter("recent").select("customer").distinct()
    )

    popularity_baseline = Recommender(
        active_customers.selectExpr("customer", "array(1D) AS features"),
        interactions.groupBy("product").agg(
            F.expr("array(double(count(*))) AS features")
        ),
    )
    holdout = purchases.filter(
        (period > as_of) & (period <= add_months(as_of, SEMESTER))
    )
    holdout = holdout.select("customer", "product", F.lit(True).alias("hit")).distinct()

    def count_hits(recommendations: DataFrame) -> DataFrame:
        joined = recommendations.join(holdout, ["customer", "product"], "left")
        return joined.selectExpr("count(*) AS n_offers", "count(hit) AS n_hits")

    with new_result(spark, output, "product_recommendations") as result_dir:
        model = Recommender.fit(interactions).saved(f"{result_dir}/model")
        recommendations = model.recommend(active_customers, interactions, per_customer)
        columns = "customer AS id_cliente", "rank", "product AS id_sku_venta", "score"
        recommendations = write_parquet(
            recommendations.selectExpr(*columns), f"{result_dir}/recommendations"
        )
        hits_by_method = {
            "model": count_hits(
                recommendations.withColumnsRenamed(_MODEL_COLUMN_NAMES)
            ),
            "most_bought": count_hits(
                popularity_baseline.recommend(
                    active_customers, interactions, per_customer
                )
            ),
        }
        report = write_parquet(
            union_with_label(hits_by_method, "method"), f"{result_dir}/hits"
        )
        logger.info("hits in the semester after %d: %s", as_of, report.collect())
    return recommendations
