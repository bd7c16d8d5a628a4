"""Deduplicate the order feed across batches, however late a duplicate arrives.

Orders are compared on normalized text and unrounded numbers. Deduplication keys can never expire,
so they are stored in a table, with one SHA-256 digest per order, rather than in streaming state.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderstar.functions.text import normalized_columns
from orderstar.operators.joins import filter_new_rows
from orderstar.schema import ORDER_COLUMNS
from orderstar.sources.compaction import filter_partitions, get_partition_values
from orderstar.sources.scratch import materialize
from orderstar.sources.warehouse import Warehouse
from orderstar.streaming.appends import compact_when_due
from orderstar.streaming.sinks import apply_batches


def digest_table_name(stream_name: str) -> str:
    """Return the name of the table that stores the digests of a stream's processed orders."""
    return f"{stream_name}_digests"


def apply_new_orders(
    messages: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    batch_handler: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `batch_handler` per batch with the earliest message of each previously unseen order.

    A batch reads only the digest partitions for its order months. Its own digests are appended
    last, so after a restart `batch_handler` receives either the same batch or a subset of a batch
    that it has already fully processed.
    """
    digest_table = digest_table_name(stream_name)
    warehouse.create(digest_table, "digest binary, order_month int", ["order_month"])

    def on_batch(orders: DataFrame, batch_id: int) -> None:
        compact_when_due(warehouse, digest_table, batch_id)
        months = get_partition_values(orders, "order_month")
        seen_digests = filter_partitions(
            warehouse.read(digest_table), "order_month", months
        )
        if not seen_digests.isEmpty():
            orders = materialize(filter_new_rows(seen_digests, orders, "digest"))
        batch_handler(orders.select(messages.columns), batch_id)
        new_digests = orders.select("digest", "order_month").hint(
            "rebalance", "order_month"
        )
        warehouse.append(digest_table, new_digests)

    return apply_batches(
        messages, warehouse, stream_name, on_batch, interval, prepare=first_copies
    )


def first_copies(messages: DataFrame) -> DataFrame:
    """Return the earliest raw message for each order, with `digest` and `order_month` added.

    Partial aggregation removes duplicates before the shuffle, so a heavily duplicated order
    shuffles only one row per input partition.
    """
    digest = F.unhex(
        F.sha2(F.to_json(F.struct(*normalized_columns(ORDER_COLUMNS))), 256)
    )
    earliest = F.min_by(F.struct(*messages.columns), "message_id").alias("first")
    orders = (
        messages.groupBy(digest.alias("digest"))
        .agg(earliest)
        .select("digest", "first.*")
    )
    month = F.year("order_date") * 100 + F.month("order_date")
    return orders.withColumn("order_month", F.coalesce(month, F.lit(0)))
