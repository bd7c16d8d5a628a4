"""Continuously load a star schema from the feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderstar.functions.rules import is_loadable
from orderstar.operators.partitioning import compact_partitions
from orderstar.quality.losses import get_unloadable_rows
from orderstar.schema import DIMENSIONS, FACT_TABLE, ORDER_COLUMNS
from orderstar.sources.warehouse import Warehouse
from orderstar.star.facts import lookup_fact_keys
from orderstar.star.storage import extend_dimensions, read_star
from orderstar.streaming.appends import append_batch
from orderstar.streaming.new_orders import apply_new_orders

QUARANTINE_TABLE = "live_quarantine"


def keep_star_loaded(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Load each distinct order in the feed as a fact, adding dimension members as needed.

    The stream owns the star schema, which starts empty. A fact's `order_id` is the ID of its source
    message. Orders with type violations or null keys are written to `live_quarantine`.
    """
    if (
        warehouse.has(FACT_TABLE)
        and "batch_id" not in warehouse.read(FACT_TABLE).columns
    ):
        raise ValueError(f"{warehouse.name} holds a star that this stream did not load")
    for dimension in DIMENSIONS:
        warehouse.create(dimension.table, dimension.schema)
    return apply_new_orders(
        feed, warehouse, FACT_TABLE, partial(_load_batch, warehouse), interval
    )


def _load_batch(warehouse: Warehouse, messages: DataFrame, batch_id: int) -> None:
    """Quarantine invalid rows, then load dimension members before the facts that reference them."""
    append_batch(
        warehouse,
        QUARANTINE_TABLE,
        compact_partitions(get_unloadable_rows(messages)),
        batch_id,
    )
    order_id = F.col("message_id").alias("order_id")
    orders = messages.filter(is_loadable()).select(order_id, *ORDER_COLUMNS)
    extend_dimensions(warehouse, orders)
    append_batch(
        warehouse, FACT_TABLE, lookup_fact_keys(orders, read_star(warehouse)), batch_id
    )
