"""Customer-month volumes and derived features, updated incrementally as sales arrive.

Each batch is pre-aggregated by customer and month before the shuffle, so a customer with a large
share of the sales does not cause data skew.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.numeric import null_safe_sum
from hectoscope.plans.datasets import BEER, NON_ALCOHOLIC
from hectoscope.plans.features import (
    CUSTOMER_PANEL,
    PANEL_KEY,
    customer_volumes,
    with_features,
)
from hectoscope.sources.scratch import materialize, resolve_output_folder
from hectoscope.sources.staging import SALES, FileStreamSource
from hectoscope.sources.tables import TableStore
from hectoscope.streaming.runner import run_stream


def latest_features(volumes: DataFrame) -> DataFrame:
    """Return one row per customer with its period count and its latest period's features."""
    features = with_features(volumes).select(
        "id_cliente",
        CUSTOMER_PANEL.over("row_number()").cast("bigint").alias("n_periods"),
        *["id_periodo", "volumen", "volumen_sem", "volumen_sem_dif6", "F_12m"],
        CUSTOMER_PANEL.is_latest().alias("latest"),
    )
    return features.filter("latest").drop("latest")


def stream_monthly_volume(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain row counts and net volume per category, customer and period.

    A streaming aggregation keeps the running totals in state and emits only the updated ones, so a
    batch never reads the stored table.
    """
    key_columns = ["id_categoria", *PANEL_KEY]
    store = TableStore(
        spark, resolve_output_folder(spark, output, "stream_monthly_volume")
    )
    file_source = FileStreamSource(spark, source, SALES)
    totals = (
        file_source.stream()
        .filter(F.col("id_categoria").isin(BEER, NON_ALCOHOLIC))
        .filter("id_cliente IS NOT NULL AND id_periodo IS NOT NULL")
        .groupBy(*key_columns)
        .agg(F.count("*").alias("n_rows"), null_safe_sum("liq_um").alias("volumen"))
    )
    upsert_batch = partial(store.upsert, "totals", key=key_columns)
    return run_stream(file_source, totals, store, upsert_batch, "totals", "update")


def stream_customer_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain each beer customer's latest rolling volume, growth and purchase frequency.

    A late-arriving sale can change any period, so features for the customers in a batch are
    recomputed from their stored monthly totals. Other customers are neither read nor written.
    """
    folder = resolve_output_folder(spark, output, "stream_customer_features")
    store = TableStore(spark, folder, {"volumes": "id_cliente"})
    file_source = FileStreamSource(spark, source, SALES)

    def apply_batch(batch: DataFrame) -> None:
        volumes = materialize(customer_volumes(batch))
        if store.has("volumes"):
            combined = store.lookup("volumes", volumes).unionByName(volumes)
            volumes = combined.groupBy(*PANEL_KEY).agg(
                F.sum("volumen").alias("volumen")
            )
        volumes = store.upsert("volumes", volumes, ["id_cliente"])
        store.upsert("features", latest_features(volumes), ["id_cliente"])

    beer_sales = file_source.stream().filter(F.col("id_categoria") == BEER)
    projected_sales = beer_sales.select("id_categoria", *PANEL_KEY, "liq_um")
    return run_stream(file_source, projected_sales, store, apply_batch, "features")
