"""Run a streaming query that writes to a table store."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from hectoscope.settings import get_setting
from hectoscope.sources import files
from hectoscope.sources.scratch import scratch_scope
from hectoscope.sources.staging import FileStreamSource, SchemaError
from hectoscope.sources.tables import TableStore

# Without a watermark, aggregation state grows unbounded, so it must be kept off the heap.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore."
_ROCKSDB_CONF = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


def run_stream(
    file_source: FileStreamSource,
    stream: DataFrame,
    store: TableStore,
    apply_batch: Callable[[DataFrame], object],
    result_table: str,
    output_mode: str = "append",
) -> DataFrame:
    """Apply each micro-batch to the store exactly once and return ``result_table``.

    The query stops after processing all available data, unless ``spark.hectoscope.stream.interval``
    is set. Its checkpoint is kept in the store's folder. Each batch is committed in one transaction
    tagged with the batch ID, so a batch that Spark replays after a restart is not written twice.

    ``stream`` reads from ``file_source``. A file that does not match the source's schema fails the
    query before any batch containing it is committed.
    """
    checkpoint_path = f"{store.log.root}/_progress"
    if not files.exists(store.spark, checkpoint_path) and store.log.has("batch_0"):
        raise FileNotFoundError(
            f"{checkpoint_path} is gone, so new batches cannot be told from old ones"
        )
    interval = get_setting(store.spark, "stream.interval")
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    schema_errors: list[SchemaError] = []

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            file_source.verify_arrivals()
        except SchemaError as error:
            schema_errors.append(error)
            raise
        if store.log.ends_with(f"batch_{batch_id}"):
            # A streaming aggregation only commits its state when its output is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.transaction(f"batch_{batch_id}"):
            apply_batch(batch)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(store.spark):
        query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if schema_errors:
            raise schema_errors[0] from None
        raise
    finally:
        query.stop()

    if not store.has(result_table):
        # No files have arrived yet. Create empty tables so that they can still be read.
        with scratch_scope(store.spark), store.transaction("empty"):
            apply_batch(store.spark.createDataFrame([], stream.schema))
    return store.read(result_table)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store. A query copies the config when it starts."""
    with _start_lock:
        unset_keys = [
            key
            for key in _ROCKSDB_CONF
            if spark.conf.get(_STATE_STORE_PREFIX + key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(_STATE_STORE_PREFIX + key, _ROCKSDB_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(_STATE_STORE_PREFIX + key)
