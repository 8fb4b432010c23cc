"""Incremental updates to stored tables from deliveries of new and restated sales.

A sale's current version is its delivery with the highest ``id_entrega``, or its history row if it
has none. Every step compares versions before writing, so results are unaffected by duplicate
messages, replayed batches or batch order, and an interrupted job can safely be restarted.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.numeric import nan_to_null
from hectoscope.operators.balances import (
    aggregate_balances,
    to_balance_entries,
    balance_total,
)
from hectoscope.plans.datasets import BEER, read_sales
from hectoscope.plans.enrichment import Dimensions
from hectoscope.plans.features import PANEL_KEY, with_features
from hectoscope.sources.scratch import cleans_up, materialize, resolve_output_folder
from hectoscope.sources.staging import (
    DELIVERIES,
    ROW_KEY,
    SALE_COLUMNS,
    Source,
    require_row_key,
    read_table,
)
from hectoscope.sources.tables import TableStore

VERSION_COLUMN = "id_entrega"

_PANEL_FILTER = (
    f"id_categoria = {BEER} AND id_cliente IS NOT NULL AND id_periodo IS NOT NULL"
)


def get_latest_versions(deliveries_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` and the version number from the latest delivery of each sale."""
    latest = F.max_by(F.struct(*columns, VERSION_COLUMN), VERSION_COLUMN).alias(
        "newest"
    )
    return (
        nan_to_null(deliveries_df)
        .groupBy(ROW_KEY)
        .agg(latest)
        .select(ROW_KEY, "newest.*")
    )


def filter_newer_versions(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop incoming sales for which ``existing_df`` already has the same or a later version."""
    existing_versions_df = existing_df.filter(
        f"{VERSION_COLUMN} IS NOT NULL"
    ).selectExpr(f"{ROW_KEY} AS held_row", f"{VERSION_COLUMN} AS held_version")
    is_stale = F.expr(f"{ROW_KEY} = held_row AND {VERSION_COLUMN} <= held_version")
    return incoming_df.join(existing_versions_df, is_stale, "left_anti")


def to_initial_versions(history_df: DataFrame) -> DataFrame:
    """Assign a null version to the history rows so that any delivery supersedes them."""
    return nan_to_null(require_row_key(history_df)).selectExpr(
        "*", f"bigint(null) AS {VERSION_COLUMN}"
    )


class VersionLedger:
    """Tracks ``columns`` of each sale's current version in a store configured with :attr:`INDEX`.

    The history is copied once. After that, a batch reads only the pages that contain its sales.
    """

    INDEX = {"versions": ROW_KEY}

    def __init__(self, store: TableStore, columns: Sequence[str]):
        self._store, self._columns = store, columns

    def start_from(self, history_df: DataFrame) -> DataFrame:
        """Initialize the ledger from the history and return the stored rows."""
        versions_df = to_initial_versions(history_df).select(
            ROW_KEY, *self._columns, VERSION_COLUMN
        )
        return self._store.replace("versions", versions_df)

    def record(self, deliveries_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Upsert a batch and return the superseded versions and the newly written versions."""
        latest_df = materialize(get_latest_versions(deliveries_df, self._columns))
        existing_df = materialize(self._store.lookup("versions", latest_df))
        upserted_df = self._store.upsert(
            "versions", filter_newer_versions(latest_df, existing_df), [ROW_KEY]
        )
        return (
            existing_df.join(upserted_df.select(ROW_KEY), ROW_KEY, "left_semi"),
            upserted_df,
        )


class SalesTable:
    """A stored sales history table that deliveries are merged into."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = TableStore(spark, folder)

    def start_from(self, history_df: DataFrame) -> None:
        """Initialize the table from the history if it does not already exist."""
        if not self._store.has("sales"):
            with self._store.transaction("history"):
                self._store.replace("sales", to_initial_versions(history_df))

    def merge(self, deliveries_df: DataFrame) -> None:
        """Upsert new and restated sales, writing only those rows."""
        updates_df = filter_newer_versions(
            get_latest_versions(deliveries_df, list(SALE_COLUMNS)), self.read()
        )
        with self._store.transaction("merge"):
            self._store.upsert("sales", updates_df, [ROW_KEY])

    def read(self) -> DataFrame:
        """Return the current version of every sale. ``id_entrega`` is null for history rows."""
        return self._store.read("sales")


class FeatureStore:
    """A stored feature table with the sale versions and monthly balances it is derived from.

    A refresh reads and rebuilds only the customers affected by a batch, so the others keep the
    dimension attributes from when they were last built.
    """

    def __init__(self, history_df: DataFrame, dimensions: Dimensions, folder: str):
        self._history = history_df
        self._dimensions = dimensions
        indexes = VersionLedger.INDEX | {"balances": "id_cliente"}
        self._store = TableStore(history_df.sparkSession, folder, indexes)
        self._ledger = VersionLedger(
            self._store, ["id_categoria", *PANEL_KEY, "liq_um"]
        )

    def build(self) -> None:
        """Build the feature table from the history if it does not already exist."""
        if not self._store.has("features"):
            with self._store.transaction("history"):
                # History rows outside the panel have no contribution to retract when restated.
                sales_df = self._ledger.start_from(self._history.filter(_PANEL_FILTER))
                balances_df = self._store.replace(
                    "balances",
                    aggregate_balances(_to_ledger_entries(sales_df, 1), PANEL_KEY),
                )
                self._store.replace("features", self._features(balances_df))

    def refresh(self, deliveries_df: DataFrame) -> None:
        """Rebuild the rows of every customer with an added, removed or updated beer sale."""
        with self._store.transaction("refresh"):
            superseded_df, upserted_df = self._ledger.record(deliveries_df)
            changes_df = materialize(
                _to_ledger_entries(superseded_df, -1).unionByName(
                    _to_ledger_entries(upserted_df, 1)
                )
            )
            affected_ids_df = materialize(changes_df.select("id_cliente").distinct())
            previous_balances_df = self._store.lookup("balances", affected_ids_df)
            balances_df = aggregate_balances(
                previous_balances_df.unionByName(changes_df), PANEL_KEY
            )
            balances_df = self._store.upsert(
                "balances", balances_df, ["id_cliente"], cleared=affected_ids_df
            )
            self._store.upsert(
                "features",
                self._features(balances_df),
                ["id_cliente"],
                cleared=affected_ids_df,
            )

    def read(self) -> DataFrame:
        """Return the feature table as of the last committed refresh."""
        return self._store.read("features")

    def _features(self, balances_df: DataFrame) -> DataFrame:
        volumes_df = balances_df.groupBy(*PANEL_KEY).agg(
            F.zeroifnull(balance_total()).alias("volumen")
        )
        return self._dimensions.attach_to_panel(with_features(volumes_df))


def sales_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert new, late and restated sales into the stored history, batched by issue month."""
    table = SalesTable(spark, resolve_output_folder(spark, output, "sales_upsert"))
    table.start_from(read_sales(spark, source))
    deliveries_df = read_table(spark, source, DELIVERIES)
    months_df = deliveries_df.selectExpr(
        "string(trunc(date(emitido_en), 'month'))"
    ).distinct()
    for (first_day,) in sorted(months_df.collect()):
        start = F.lit(first_day).cast("date")
        table.merge(_filter_by_issue_time(deliveries_df, start, F.add_months(start, 1)))
    return table.read()


@cleans_up
def feature_table_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch_starts: Sequence[str] = ("2025-03-01",),
) -> DataFrame:
    """Refresh the stored feature table with new months, late-arriving rows and restatements.

    Deliveries are processed in batches. Each date in ``batch_starts`` starts a new batch.
    """
    folder = resolve_output_folder(spark, output, "feature_table_refresh")
    store = FeatureStore(
        read_sales(spark, source), Dimensions.read(spark, source), folder
    )
    store.build()
    deliveries_df = read_table(spark, source, DELIVERIES)
    for start, end in pairwise([None, *map(F.lit, sorted(batch_starts)), None]):
        store.refresh(_filter_by_issue_time(deliveries_df, start, end))
    return store.read()


def _to_ledger_entries(sales_df: DataFrame, sign: int) -> DataFrame:
    return to_balance_entries(sales_df.filter(_PANEL_FILTER), PANEL_KEY, "liq_um", sign)


def _filter_by_issue_time(
    df: DataFrame, start: Column | None, end: Column | None
) -> DataFrame:
    if start is not None:
        df = df.filter(F.col("emitido_en") >= start.cast("timestamp_ntz"))
    if end is not None:
        df = df.filter(F.col("emitido_en") < end.cast("timestamp_ntz"))
    return df
