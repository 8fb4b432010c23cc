"""Enrich sales with customer, district and economic indicator dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.frames import Datasets, union_with_label
from hectoscope.functions.numeric import nan_to_null, null_safe_sum
from hectoscope.operators.joins import lookup_join, with_reliable_size_estimate
from hectoscope.operators.panel import Panel
from hectoscope.plans.datasets import BEER, CATEGORIES, NON_ALCOHOLIC, read_sales
from hectoscope.sources.staging import (
    CUSTOMERS,
    DISTRICTS,
    INDICATORS,
    ROW_KEY,
    Source,
    read_table,
)

CATEGORY_CUSTOMER_PANEL = Panel(("id_categoria", "id_cliente"), "id_periodo")

# Maps each category code to the name of its enriched sales dataset.
ENRICHED_DATASETS = {code: f"df_full_{name}" for name, code in CATEGORIES.items()}


@dataclass(frozen=True)
class Dimensions:
    """The customer, district and indicator dimension tables, each keyed by its first column.

    All joins are null-safe left joins, so duplicate dimension keys cause row fan-out, and a sale
    with an unknown customer is kept and matches any district with a null key. Use
    :meth:`deduplicated` to prevent both fan-out and null-key matches.
    """

    customers: DataFrame
    districts: DataFrame
    indicators: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: Source) -> Dimensions:
        """Read the dimension tables from a source, replacing NaN with null."""
        tables = (
            read_table(spark, source, name)
            for name in (CUSTOMERS, DISTRICTS, INDICATORS)
        )
        return cls(
            *(nan_to_null(with_reliable_size_estimate(table)) for table in tables)
        )

    def deduplicated(self) -> Dimensions:
        """Return the dimensions with one row per non-null key."""
        return Dimensions(
            *map(one_row_per_key, (self.customers, self.districts, self.indicators))
        )

    def attach_to_sales(self, sales: DataFrame) -> DataFrame:
        """Join the dimensions to individual sales, which may be skewed by customer."""
        return self._with_context(
            lookup_join(nan_to_null(sales), self.customers, ["id_cliente"])
        )

    def attach_to_panel(self, panel_df: DataFrame) -> DataFrame:
        """Join the dimensions to a customer-month panel.

        The panel has no null or skewed customer keys, so a plain join is sufficient. It reuses the
        partitioning by customer from the upstream window functions.
        """
        joined = panel_df.join(self.customers, "id_cliente", "left")
        return self._with_context(
            joined.select(*panel_df.columns, *self.customers.columns[1:])
        )

    def _with_context(self, df: DataFrame) -> DataFrame:
        with_district = lookup_join(df, self.districts, ["id_barrio"])
        return lookup_join(with_district, self.indicators, ["id_periodo"])


def one_row_per_key(dimension: DataFrame) -> DataFrame:
    """Deduplicate on the first column, dropping null keys and taking each attribute's minimum."""
    key, *attributes = dimension.columns
    grouped = dimension.filter(f"{key} IS NOT NULL").groupBy(key)
    return grouped.agg(*(F.expr(f"min({name}) AS {name}") for name in attributes))


def customer_attributes(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    """Return one row per customer with the given attribute columns."""
    customers = read_table(spark, source, CUSTOMERS).select("id_cliente", *columns)
    return one_row_per_key(with_reliable_size_estimate(customers))


def enriched_datasets(spark: SparkSession, source: Source) -> Datasets:
    """Return each category's enriched sales and enriched monthly totals as separate datasets."""
    dimensions = Dimensions.read(spark, source)
    datasets = {}
    for code, name in ENRICHED_DATASETS.items():
        datasets[name] = dimensions.attach_to_sales(
            read_sales(spark, source, code).drop(ROW_KEY)
        )
        datasets[f"{name}_mensual"] = enriched_monthly_dataset(spark, source, code)
    return datasets


def enriched_monthly_dataset(
    spark: SparkSession, source: Source, category: int
) -> DataFrame:
    """Return the enriched monthly totals for one category."""
    return enrich_monthly(spark, source, (category,)).drop("id_categoria")


def monthly_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Compute net volume per customer and month, for beer and for non-alcoholic drinks."""
    sales = read_sales(spark, source, BEER, NON_ALCOHOLIC)
    return CATEGORY_CUSTOMER_PANEL.totals(sales, "liq_um", "volumen")


def enrich_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Join customer, district and economic attributes to every beer and non-alcoholic sale."""
    sales = read_sales(spark, source, BEER, NON_ALCOHOLIC)
    return Dimensions.read(spark, source).attach_to_sales(sales)


def enrich_monthly(
    spark: SparkSession,
    source: Source,
    categories: tuple[int, ...] = (BEER, NON_ALCOHOLIC),
) -> DataFrame:
    """Sum sales by category, customer and month, then join the dimensions to the totals."""
    totals = CATEGORY_CUSTOMER_PANEL.totals(
        read_sales(spark, source, *categories), "liq_um", "liq_um"
    )
    return Dimensions.read(spark, source).attach_to_panel(totals)


def join_coverage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count sales by match status in each dimension join to detect unmatched keys and fan-out.

    ``status`` is no_key, unmatched, single or multiple. Null keys never match in this audit. A
    sale's district keys come from its rows in the customer dimension. Sales are pre-aggregated by
    join key, so the audit needs one scan and never shuffles individual sales.
    """
    dimensions = Dimensions.read(spark, source)

    def count_rows_per_key(dimension: DataFrame) -> DataFrame:
        key = F.col(dimension.columns[0]).cast("bigint").alias("key")
        return dimension.groupBy(key).agg(F.count("*").alias("matches"))

    customer_districts = dimensions.customers.select(
        "id_cliente", F.col("id_barrio").alias("key")
    ).dropna()
    district_match_counts = (
        lookup_join(
            customer_districts.distinct(),
            count_rows_per_key(dimensions.districts),
            ["key"],
        )
        .groupBy(F.col("id_cliente").alias("key"))
        .agg(F.expr("coalesce(sum(matches), 0) AS matches"))
    )
    match_counts = union_with_label(
        {
            CUSTOMERS: count_rows_per_key(dimensions.customers),
            DISTRICTS: district_match_counts,
            INDICATORS: count_rows_per_key(dimensions.indicators),
        },
        "dimension",
    )

    join_keys_expr = "stack(2, true, id_cliente, false, bigint(id_periodo))"
    dimensions_expr = (
        f"if(by_customer, array('{CUSTOMERS}', '{DISTRICTS}'), array('{INDICATORS}'))"
    )
    totals = (
        read_sales(spark, source, BEER, NON_ALCOHOLIC)
        .selectExpr("*", f"{join_keys_expr} AS (by_customer, key)")
        .groupBy("id_categoria", "by_customer", "key")
        .agg(F.count("*").alias("n_rows"), null_safe_sum("liq_um").alias("volumen"))
        .selectExpr("*", f"explode({dimensions_expr}) AS dimension")
    )
    status = F.expr(
        f"""CASE WHEN key IS NULL OR (dimension = '{DISTRICTS}' AND matches IS NULL) THEN 'no_key'
                 WHEN matches > 1 THEN 'multiple'
                 WHEN matches = 1 THEN 'single'
                 ELSE 'unmatched' END"""
    )
    return (
        totals.join(match_counts, ["dimension", "key"], "left")
        .groupBy("id_categoria", "dimension", status.alias("status"))
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("volumen").alias("volumen"))
    )
