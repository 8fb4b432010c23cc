"""Monthly totals, updated incrementally as deliveries add, restate and reclassify sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.frames import union_all
from hectoscope.operators.balances import (
    aggregate_balances,
    to_balance_entries,
    balance_total,
)
from hectoscope.plans.restatements import VersionLedger
from hectoscope.sources.scratch import resolve_output_folder
from hectoscope.sources.staging import DELIVERIES, SALES, FileStreamSource, read_table
from hectoscope.sources.tables import TableStore
from hectoscope.streaming.runner import run_stream

GROUP_KEYS = ("id_periodo", "id_categoria", "tipo_mix")
TOTALS_COLUMNS = (
    "periodo",
    "id_categoria",
    "tipo_mix",
    "cantidad_ventas",
    "venta_hecto_litros",
)


def stream_restated_trends(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain row counts and volume per period, category and family, applying restatements.

    Totals are initialised from the sales history, which is read only on the first run. Each batch
    retracts superseded versions from their groups and adds the new ones. Duplicates and stale
    versions are ignored.
    """
    folder = resolve_output_folder(spark, output, "stream_restated_trends")
    store = TableStore(spark, folder, VersionLedger.INDEX)
    ledger = VersionLedger(store, [*GROUP_KEYS, "liq_um"])
    file_source = FileStreamSource(spark, source, DELIVERIES)
    if not store.has("balances"):
        with store.transaction("history"):
            history = ledger.start_from(read_table(spark, source, SALES))
            store.replace(
                "balances",
                aggregate_balances(
                    to_balance_entries(history, GROUP_KEYS, "liq_um"), GROUP_KEYS
                ),
            )

    def apply_batch(batch: DataFrame) -> None:
        superseded, added = ledger.record(batch)
        deltas = to_balance_entries(
            superseded, GROUP_KEYS, "liq_um", sign=-1
        ), to_balance_entries(added, GROUP_KEYS, "liq_um")
        balances = aggregate_balances(
            union_all([store.read("balances"), *deltas]), GROUP_KEYS
        )
        grouped = store.replace("balances", balances).groupBy(*GROUP_KEYS)
        totals = grouped.agg(F.sum("n"), balance_total())
        store.replace("totals", totals.toDF(*TOTALS_COLUMNS))

    return run_stream(file_source, file_source.stream(), store, apply_batch, "totals")
