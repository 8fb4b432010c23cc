"""Customer volume analysis: segments, districts, peer groups and behavioural scores.

Customers are deduplicated by taking the minimum of each attribute, so no sale is counted twice.
Sales are always aggregated per customer before being joined to a dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.numeric import null_safe_sum
from hectoscope.functions.periods import (
    is_valid_month,
    month_number,
    period_code,
    year_of,
)
from hectoscope.operators.joins import join_summary
from hectoscope.operators.ranking import count_below, running_totals
from hectoscope.operators.summary import frequency_table, summarize
from hectoscope.plans.datasets import BEER, NON_ALCOHOLIC, read_sales
from hectoscope.plans.enrichment import customer_attributes, one_row_per_key
from hectoscope.plans.features import CUSTOMER_PANEL, beer_months, customer_volumes
from hectoscope.sources.scratch import materialize
from hectoscope.sources.staging import DISTRICTS, Source, read_table

CATEGORY_YEAR_KEYS = ("id_categoria", "sale_year")
DEFAULT_YEAR = 2024
SCORE_LEVELS = 5


def purchase_behaviour(spark: SparkSession, source: Source, year: int) -> DataFrame:
    """Compute purchase metrics for each beer customer with a net purchase in ``year``.

    ``recency`` is the number of months from the latest purchase month to December, ``frequency``
    is the number of purchase months, and ``volumen`` is their total volume.
    """
    monthly_volumes = customer_volumes(_read_beer_sales_for_year(spark, source, year))
    purchases = monthly_volumes.filter("volumen > 0 AND NOT isnan(volumen)")
    return purchases.groupBy("id_cliente").agg(
        (F.lit(year * 100 + 12) - F.max("id_periodo")).alias("recency"),
        F.count("*").cast("int").alias("frequency"),
        F.sum("volumen").alias("volumen"),
    )


def segment_volume_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Report yearly volume and distinct customers by segment and channel, with all subtotals."""
    attributes = customer_attributes(spark, source, "segmento", "canal")
    by_customer = _customer_year_totals(spark, source).join(
        attributes, "id_cliente", "left"
    )
    keys = list(CATEGORY_YEAR_KEYS)
    grouping_sets = [
        [*keys, "segmento", "canal"],
        [*keys, "segmento"],
        [*keys, "canal"],
        keys,
    ]
    totals = by_customer.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.expr(
            "array('segmento_canal', 'segmento', 'canal', 'total')[grouping_id()] AS level"
        ),
        F.sum("n_rows").alias("n_rows"),
        # A customer has one row per category and year here, so a plain count is a distinct count.
        F.count("id_cliente").alias("n_customers"),
        F.sum("volumen").alias("volumen"),
    )
    return totals.select(
        *keys, "level", "segmento", "canal", "n_rows", "n_customers", "volumen"
    )


def district_penetration(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Rank districts by yearly beer volume per 1,000 inhabitants to identify underserved areas."""
    demand = (
        customer_attributes(spark, source, "id_barrio")
        .join(_yearly_volumes(spark, source, year), "id_cliente", "left")
        .groupBy("id_barrio")
        .agg(
            F.count("*").alias("n_customers"),
            F.expr("count_if(volumen > 0) AS n_buyers"),
            F.sum("volumen").alias("volumen"),
        )
    )
    districts = read_table(spark, source, DISTRICTS).select("id_barrio", "n_habitantes")
    penetration = one_row_per_key(districts).join(demand, "id_barrio", "left")
    penetration = penetration.fillna(0, demand.columns[1:]).selectExpr(
        "*", "if(n_habitantes > 0, 1000 * volumen / n_habitantes, null) AS hl_per_1000"
    )
    ranked = count_below(materialize(penetration), {"ahead": "-hl_per_1000"})
    return ranked.selectExpr(*penetration.columns, "int(ahead + 1) AS rank")


def peer_volume_gap(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Estimate each beer customer's growth potential as the gap to its peers' 75th percentile.

    Peers are buyers in the same channel and municipality.
    """
    keys = ["canal", "id_comuna"]
    buyers = _yearly_volumes(spark, source, year).filter("volumen > 0")
    attributes = customer_attributes(spark, source, *keys).dropna()
    buyers = materialize(buyers.join(attributes, "id_cliente"))
    freq_df = buyers.groupBy(*keys, F.col("volumen").alias("value")).agg(
        F.count("*").alias("n")
    )
    peer_stats = summarize(materialize(freq_df), keys, {"peer_p75": 0.75})
    peer_stats = peer_stats.selectExpr(
        *keys, "count + n_infinite AS n_peers", "peer_p75"
    )
    return join_summary(buyers, peer_stats, keys).selectExpr(
        "id_cliente",
        *keys,
        "volumen",
        "n_peers",
        "peer_p75",
        "greatest(peer_p75 - volumen, 0D) AS gap",
    )


def rfv_scores(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Score beer customers from 1 to 5 on recency, frequency and volume over one year.

    A score drops by one for each full quintile of customers that ranks strictly higher, so the best
    value always scores 5 and ties get the same score.
    """
    customers = materialize(purchase_behaviour(spark, source, year))
    n_customers = max(customers.count(), 1)
    sort_exprs = {"r": "recency", "f": "-frequency", "v": "-volumen"}
    return count_below(customers, sort_exprs).selectExpr(
        *customers.columns,
        *(
            f"int({SCORE_LEVELS} - {SCORE_LEVELS} * {metric} DIV {n_customers}) AS {metric}_score"
            for metric in sort_exprs
        ),
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and volume for beer customers, grouped by first purchase month.

    Returns one row per ``cohort`` and month, including months without buyers, up to the last month
    with beer sales. ``age`` is the number of months since the cohort's first purchase.
    """
    has_purchase = "volumen > 0 AND NOT isnan(volumen)"
    cohort = CUSTOMER_PANEL.over(f"min(if({has_purchase}, id_periodo, null))")
    activity = (
        beer_months(spark, source)
        .withColumn("cohort", cohort)
        .groupBy("cohort", "id_periodo")
    )
    agg_exprs = (
        f"count_if({has_purchase}) AS n_buyers",
        f"sum(if({has_purchase}, volumen, 0)) AS volumen",
    )
    activity = materialize(activity.agg(*map(F.expr, agg_exprs)))
    last_month = F.lit(activity.agg(F.max(month_number("id_periodo"))).first()[0]).cast(
        "int"
    )
    # Every customer buys in the cohort's first month, so that buyer count is the cohort size.
    cohorts = activity.filter("cohort = id_periodo").selectExpr(
        "cohort", "n_buyers AS n_customers"
    )
    months = cohorts.withColumn(
        "month", F.explode(F.sequence(month_number("cohort"), last_month))
    )
    months = months.withColumn("id_periodo", period_code("month"))
    filled = months.join(activity, ["cohort", "id_periodo"], "left").fillna(0)
    return filled.select(
        "cohort",
        "id_periodo",
        (F.col("month") - month_number("cohort")).alias("age"),
        "n_customers",
        "n_buyers",
        F.expr("n_buyers / n_customers AS retention"),
        "volumen",
    )


def volume_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the customer concentration of each category's yearly volume.

    Includes only customers with positive net volume. Returns the Gini coefficient and the volume
    shares of the largest customer and of the top 1% and 10%, rounded up to whole customers.
    """
    buyers = _customer_year_totals(spark, source).filter(
        "id_cliente IS NOT NULL AND volumen > 0"
    )
    freq_df = frequency_table(buyers, CATEGORY_YEAR_KEYS, "volumen")
    ranked = running_totals(freq_df, CATEGORY_YEAR_KEYS, ["value"])

    def top_share(percent: int) -> Column:
        n_larger = "n_total - n_before - n"
        top_n = f"(n_total * {percent} + 99) DIV 100"
        n_in_top = f"greatest(0, least(n, {top_n} - ({n_larger})))"
        return F.expr(
            f"sum(value * {n_in_top}) / sum(value * n) AS top_{percent}_pct_share"
        )

    # Gini numerator: the sum of pairwise differences, from the counts below and above each volume.
    pairwise_diff_sum = "sum(value * n * (2 * n_before + n - n_total))"
    return ranked.groupBy(*CATEGORY_YEAR_KEYS).agg(
        F.sum("n").alias("n_customers"),
        F.expr("sum(value * n) AS volumen"),
        F.expr(f"{pairwise_diff_sum} / (sum(n) * sum(value * n)) AS gini"),
        F.expr("max(value) / sum(value * n) AS largest_share"),
        top_share(1),
        top_share(10),
    )


def _customer_year_totals(spark: SparkSession, source: Source) -> DataFrame:
    sales = read_sales(spark, source, BEER, NON_ALCOHOLIC).filter(
        is_valid_month("id_periodo")
    )
    by_customer = sales.withColumn("sale_year", year_of("id_periodo"))
    by_customer = by_customer.groupBy(*CATEGORY_YEAR_KEYS, "id_cliente")
    return by_customer.agg(
        F.count("*").alias("n_rows"), null_safe_sum("liq_um").alias("volumen")
    )


def _read_beer_sales_for_year(
    spark: SparkSession, source: Source, year: int
) -> DataFrame:
    in_year = F.col("id_periodo").between(year * 100 + 1, year * 100 + 12)
    return read_sales(spark, source, BEER).filter(in_year)


def _yearly_volumes(spark: SparkSession, source: Source, year: int) -> DataFrame:
    sales = _read_beer_sales_for_year(spark, source, year).filter(
        "id_cliente IS NOT NULL"
    )
    return sales.groupBy("id_cliente").agg(null_safe_sum("liq_um").alias("volumen"))
