"""Tests that streaming and merge results are independent of ordering, batching and restarts."""

from __future__ import annotations

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest

from hectoscope.definitions import sql_definition
from hectoscope.plans.datasets import read_sales
from hectoscope.plans.enrichment import Dimensions
from hectoscope.plans.restatements import FeatureStore, SalesTable
from hectoscope.sources import files
from hectoscope.sources.commits import CommitLog, current_folder
from hectoscope.sources.staging import DELIVERIES, SALES, SchemaError, read_table
from hectoscope.streaming import deliveries, restated, volumes
from tests.awkward import build_edge_case_tables
from tests.support import (
    arrow_table,
    assert_rows,
    assert_same_table,
    beer_sales,
    metered,
    month_range,
    run_sql,
    settings,
    write_source,
)

STREAMED_TABLES = {
    volumes.stream_monthly_volume: SALES,
    volumes.stream_customer_features: SALES,
    deliveries.stream_enrich_sales: DELIVERIES,
    deliveries.stream_outlier_alerts: DELIVERIES,
    deliveries.stream_delivery_quality: DELIVERIES,
    restated.stream_restated_trends: DELIVERIES,
}


class FileArrivalSimulator:
    """Write the edge-case tables, delivering one incrementally as three files of shuffled rows."""

    def __init__(self, folder, streamed_table):
        self.source = str(folder)
        self._streamed = streamed_table
        self._inbox = folder / f"{streamed_table}.parquet"
        self._inbox.mkdir(parents=True)
        tables = build_edge_case_tables()
        self._rows = tables.pop(streamed_table)
        random.Random(11).shuffle(self._rows)
        self._parts = count()
        for name, rows in tables.items():
            pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")

    def send(self, days_old=0):
        part = next(self._parts)
        table = arrow_table(self._streamed, self._rows[part::3])
        temp_path = self._inbox / f"_{part}"
        mtime = time.time() - days_old * 86_400
        pq.write_table(table, temp_path)
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(self._inbox / f"{part}.parquet")


def inject_commit_failure(monkeypatch, label, after_commit):
    """Make the commit with this label fail just before or just after it takes effect."""
    original_announce = files.OwnedFolder.announce

    def announce_with_failure(folder, marker):
        committed = (after_commit or label not in folder.name) and original_announce(
            folder, marker
        )
        if label in folder.name:
            raise RuntimeError("stopped for the test")
        return committed

    monkeypatch.setattr(files.OwnedFolder, "announce", announce_with_failure)


def test_stream_can_start_with_empty_source(spark, tmp_path):
    simulator = FileArrivalSimulator(tmp_path / "source", DELIVERIES)
    output = str(tmp_path / "out")
    assert deliveries.stream_delivery_quality(spark, simulator.source, output).isEmpty()
    simulator.send()
    expected = run_sql(simulator.source, sql_definition("stream_delivery_quality"))
    assert_same_table(
        deliveries.stream_delivery_quality(spark, simulator.source, output), expected
    )


def test_stream_fails_to_resume_without_checkpoint(spark, awkward, tmp_path):
    with CommitLog(spark, str(tmp_path)).commit("batch_0"):
        pass
    with pytest.raises(FileNotFoundError, match="_progress"):
        deliveries.stream_delivery_quality(spark, awkward, str(tmp_path))


def test_merge_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    df = read_table(spark, awkward, DELIVERIES)
    newer_df = df.filter("id_entrega >= 150")
    older_df = df.filter("id_entrega < 150")
    for batch_df in (newer_df, older_df, newer_df):
        table = SalesTable(spark, str(tmp_path))
        table.start_from(read_sales(spark, awkward))
        table.merge(batch_df)
    assert_same_table(table.read(), run_sql(awkward, sql_definition("sales_upsert")))


def test_refresh_writes_only_affected_customers(spark, awkward, tmp_path):
    store = FeatureStore(
        read_sales(spark, awkward), Dimensions.read(spark, awkward), str(tmp_path)
    )
    store.build()
    unaffected_df = store.read().filter("id_cliente <> 202")
    batch_df = read_table(spark, awkward, DELIVERIES).filter("id_cliente = 202")
    for expected_keys in ([(202,)], []):
        store.refresh(batch_df)
        changes_df = spark.read.parquet(
            f"{current_folder(spark, str(tmp_path))}/features/changes"
        )
        assert_rows(changes_df.select("id_cliente"), expected_keys)
    assert_same_table(store.read(), unaffected_df)


def test_running_stream_fails_on_file_with_missing_column(spark, tmp_path):
    simulator = FileArrivalSimulator(tmp_path / "source", SALES)
    output = str(tmp_path / "out")
    simulator.send()
    trigger_config = {"spark.hectoscope.stream.interval": "100 milliseconds"}
    with settings(spark, trigger_config), ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            volumes.stream_customer_features, spark, simulator.source, output
        )
        try:
            while not CommitLog(spark, output).has("batch_0"):
                assert not future.done()
                time.sleep(0.2)
            invalid_table = arrow_table(
                SALES, beer_sales((1, 202401, 2.0))
            ).drop_columns("liq_um")
            pq.write_table(invalid_table, tmp_path / "narrow")
            (tmp_path / "narrow").rename(
                f"{simulator.source}/{SALES}.parquet/narrow.parquet"
            )
            with pytest.raises(SchemaError, match="narrow.parquet .* liq_um is absent"):
                future.result(timeout=300)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert len(CommitLog(spark, output)) == 1


@pytest.mark.parametrize("job", ["refresh", "restated trends", "customer features"])
def test_incremental_reads_stay_bounded_as_history_grows(spark, tmp_path, job):
    batch = [
        (i, datetime(2025, 1, 1), 700 * i, 1, 60 * i, 202501, "LAGER", 7, 2.0)
        for i in (1, 2)
    ]

    def count_rows_read(n_customers):
        sales = [
            (c, month, 1.5)
            for c in range(n_customers)
            for month in month_range(202301, 24)
        ]
        history = random.Random(1).sample(beer_sales(*sales), len(sales))
        folder = tmp_path / str(n_customers)
        output = str(tmp_path / f"out{n_customers}")
        if job == "refresh":
            source = write_source(folder, venta_historica=history, venta_entregas=batch)
            store = FeatureStore(
                read_sales(spark, source), Dimensions.read(spark, source), output
            )
            store.build()
            with metered(spark) as rows:
                store.refresh(read_table(spark, source, DELIVERIES))
            return rows["read"]

        for name, rows in {SALES: history, DELIVERIES: []}.items():
            (folder / f"{name}.parquet").mkdir(parents=True)
            pq.write_table(
                arrow_table(name, rows), folder / f"{name}.parquet/0.parquet"
            )
        stream = restated.stream_restated_trends
        name = DELIVERIES
        new_rows = batch
        if job == "customer features":
            stream = volumes.stream_customer_features
            name = SALES
            new_rows = [x[2:] for x in batch]
        stream(spark, str(folder), output)
        pq.write_table(
            arrow_table(name, new_rows), folder / f"{name}.parquet/1.parquet"
        )
        with metered(spark) as rows:
            stream(spark, str(folder), output)
        return rows["read"]

    assert count_rows_read(10_000) <= 1.5 * count_rows_read(1_000) < 12_000
