"""Start streaming queries that write to a warehouse and resume from checkpoints.

Checkpoints are stored in the warehouse directory, alongside the output tables. Without an
`interval`, a query processes all available data and terminates. With one, such as "1 minute", it
runs until it is stopped.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderstar.sources.scratch import materialize, scratch_scope
from orderstar.sources.warehouse import Warehouse
from orderstar.streaming.upserts import KeyedTable

# State grows with the feed, so store it on disk and checkpoint only each batch's changelog.
# Tracking the row count for progress reports would cost a read before every write.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = Lock()


def upsert_stream(
    updates: DataFrame,
    warehouse: Warehouse,
    table: KeyedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into `table`. It must be grouped by the table's keys."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(warehouse, batch_df)

    return apply_batches(updates, warehouse, table.name, upsert_batch, interval)


def apply_batches(
    updates: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    batch_handler: Callable[[DataFrame, int], None],
    interval: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Call `batch_handler` with each batch's new or updated rows and its batch ID.

    An interrupted batch is replayed on restart, so `batch_handler` must be idempotent. It receives
    the materialized output of `prepare`, which it can read multiple times.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_handler(materialize(prepare(batch_df), warehouse.spark), batch_id)

    with _use_state_store_defaults(warehouse.spark):
        writer = _build_stream_writer(updates, warehouse, stream_name, interval)
        return writer.outputMode("update").foreachBatch(on_batch).start()


def _build_stream_writer(
    df: DataFrame, warehouse: Warehouse, stream_name: str, interval: str | None
) -> DataStreamWriter:
    writer = df.writeStream.queryName(f"{warehouse.name}_{stream_name}").option(
        "checkpointLocation", f"{warehouse.location}/_checkpoints/{stream_name}"
    )
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `STATE_STORE_DEFAULTS` to unset keys so a starting query inherits them."""
    with _stream_start_lock:
        unset_keys = [
            key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
