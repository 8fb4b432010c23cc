"""Streaming jobs that deduplicate deliveries, however late a duplicate arrives.

Duplicates can arrive at any time, so a watermark could never safely evict streaming deduplication
state. Instead, each batch is checked against the stored delivery IDs, reading only those within
the batch's ID range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.periods import first_day
from hectoscope.operators.joins import lookup_join
from hectoscope.plans.audit import sale_defects
from hectoscope.plans.datasets import BEER, NON_ALCOHOLIC
from hectoscope.plans.enrichment import Dimensions
from hectoscope.plans.families import FAMILY_KEYS, family_fences
from hectoscope.sources.scratch import materialize, resolve_output_folder
from hectoscope.sources.staging import DELIVERIES, FileStreamSource
from hectoscope.sources.tables import TableStore
from hectoscope.streaming.runner import run_stream

# A delivery is late if its period is at least this many calendar months before its issue date.
ALLOWED_LATENESS_MONTHS = 2


def stream_enrich_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Enrich incoming deliveries with customer, district and economic attributes.

    Each restatement is a separate delivery, so every version of a sale is kept.
    """
    store = TableStore(
        spark, resolve_output_folder(spark, output, "stream_enrich_sales")
    )
    dimensions = Dimensions.read(spark, source)
    file_source = FileStreamSource(spark, source, DELIVERIES)
    deliveries = file_source.stream().drop("emitido_en")
    deliveries = deliveries.filter(F.col("id_categoria").isin(BEER, NON_ALCOHOLIC))

    def apply_batch(batch: DataFrame) -> None:
        store.append(
            "enriched",
            dimensions.attach_to_sales(
                _filter_new_deliveries(store, "enriched", batch)
            ),
        )

    return run_stream(file_source, deliveries, store, apply_batch, "enriched")


def stream_outlier_alerts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each delivery whose volume is outside its family's historical fences.

    The outlier fences are persisted on the first run and reused unchanged after a restart.
    """
    store = TableStore(
        spark, resolve_output_folder(spark, output, "stream_outlier_alerts")
    )
    if not store.has("fences"):
        with store.transaction("fences"):
            store.replace("fences", family_fences(spark, source))
    fences = store.read("fences")

    def apply_batch(batch: DataFrame) -> None:
        alerts = (
            lookup_join(batch, fences, FAMILY_KEYS, "inner")
            .filter("NOT isnan(liq_um) AND (liq_um < lower OR liq_um > upper)")
            .selectExpr("*", "if(liq_um < lower, 'low', 'high') AS side")
        )
        store.append("alerts", _filter_new_deliveries(store, "alerts", alerts))

    file_source = FileStreamSource(spark, source, DELIVERIES)
    deliveries = file_source.stream().select(
        "id_entrega", "row_id", *FAMILY_KEYS, "liq_um"
    )
    return run_stream(file_source, deliveries, store, apply_batch, "alerts")


def stream_delivery_quality(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Track daily data quality metrics: duplicates, late arrivals, bad volumes and missing keys.

    ``n_messages`` counts all messages by issue date, including duplicates. The other metrics count
    each delivery once and are not mutually exclusive.
    """
    store = TableStore(
        spark, resolve_output_folder(spark, output, "stream_delivery_quality")
    )
    defects = sale_defects()
    lateness_cutoff = F.add_months(
        F.trunc("issue_date", "month"), 1 - ALLOWED_LATENESS_MONTHS
    )
    metrics = {
        "n_deliveries": F.lit(True),
        "n_negative": defects["negative_volume"],
        "n_missing_volume": defects["missing_volume"],
        "n_missing_key": defects["missing_key"],
        "n_invalid_period": defects["invalid_period"],
        "n_late": first_day("id_periodo") < lateness_cutoff,
    }

    def apply_batch(batch: DataFrame) -> None:
        deliveries = materialize(batch.groupBy(*batch.columns).count())
        seen_ids = _read_stored_delivery_ids(store, "seen", deliveries).withColumn(
            "seen", F.lit(True)
        )
        flagged = deliveries.join(seen_ids, "id_entrega", "left")
        daily = flagged.groupBy("issue_date").agg(
            F.sum("count").alias("n_messages"),
            *(
                F.expr(f"count_if({name} AND seen IS NULL) AS {name}")
                for name in metrics
            ),
        )
        if store.has("daily"):
            combined = store.read("daily").unionByName(daily).groupBy("issue_date")
            daily = combined.agg(
                *(F.sum(name).alias(name) for name in daily.columns[1:])
            )
        store.replace("daily", daily)
        store.append("seen", flagged.filter("seen IS NULL").select("id_entrega"))

    file_source = FileStreamSource(spark, source, DELIVERIES)
    quality_flags = (
        file_source.stream()
        .withColumn("issue_date", F.to_date("emitido_en"))
        .withColumns(metrics)
    )
    quality_flags = quality_flags.select("id_entrega", "issue_date", *metrics)
    return run_stream(file_source, quality_flags, store, apply_batch, "daily")


def _filter_new_deliveries(
    store: TableStore, table: str, batch: DataFrame
) -> DataFrame:
    """Deduplicate the batch and drop deliveries that are already in the table."""
    return batch.distinct().join(
        _read_stored_delivery_ids(store, table, batch), "id_entrega", "left_anti"
    )


def _read_stored_delivery_ids(
    store: TableStore, table: str, batch: DataFrame
) -> DataFrame:
    """Read stored delivery IDs within the batch's ID range; Parquet statistics prune the rest."""
    if not store.has(table):
        return batch.select("id_entrega").limit(0)
    min_id, max_id = batch.agg(F.min("id_entrega"), F.max("id_entrega")).first()
    return (
        store.read(table)
        .select("id_entrega")
        .filter(F.col("id_entrega").between(min_id, max_id))
    )
