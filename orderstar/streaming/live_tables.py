"""Live feed tables. Late messages are never dropped, and batch boundaries do not affect results.

Each function takes the streaming DataFrame from `read_feed` and returns the started query.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderstar.functions.aggregates import safe_divide
from orderstar.functions.dates import hour_start
from orderstar.functions.rules import (
    any_blank,
    any_null,
    has_null_key,
    is_loadable,
    cast_measures,
)
from orderstar.functions.text import normalize_text
from orderstar.operators.ranking import top_n_per_group
from orderstar.schema import MEASURE_COLUMNS, ORDER_COLUMNS
from orderstar.sources.warehouse import Warehouse
from orderstar.streaming.appends import append_batch
from orderstar.streaming.new_orders import apply_new_orders
from orderstar.streaming.sinks import upsert_stream
from orderstar.streaming.upserts import KeyedTable

ORDERS_TABLE = "live_orders"
LEADERBOARD_TABLE = "live_leaderboard"
HOURLY_QUALITY = KeyedTable("live_hourly_quality", ("hour_start",))
CITY_KPIS = KeyedTable("live_city_kpis", ("order_date", "city"))
MENU = KeyedTable("live_menu", ("city", "restaurant_name", "dish_name"), buckets=64)
# Running totals used to compute the KPIs and the leaderboard.
CITY_SUMS = KeyedTable("live_city_sums", CITY_KPIS.keys)
RESTAURANT_ORDERS = KeyedTable(
    "live_restaurant_orders", ("city", "restaurant_name"), buckets=16
)

LATE_AFTER_DAYS = 2


def keep_distinct_orders(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append normalized orders to `live_orders`, dropping duplicates however late they arrive."""

    def append_orders(messages: DataFrame, batch_id: int) -> None:
        append_batch(
            warehouse,
            ORDERS_TABLE,
            normalize_text(messages).select(*ORDER_COLUMNS),
            batch_id,
        )

    return apply_new_orders(feed, warehouse, ORDERS_TABLE, append_orders, interval)


def keep_hourly_quality(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count the messages with nulls, blanks or late orders per hour in `live_hourly_quality`."""
    days_late = F.datediff(F.col("received_at").cast("date"), "order_date")
    hourly_counts = feed.groupBy(hour_start("received_at").alias("hour_start")).agg(
        F.count("*").alias("messages"),
        F.count_if(any_null(ORDER_COLUMNS)).alias("null_rows"),
        F.count_if(has_null_key()).alias("null_key_rows"),
        F.count_if(any_blank()).alias("blank_rows"),
        F.count_if(days_late >= LATE_AFTER_DAYS).alias("late_rows"),
    )
    return upsert_stream(hourly_counts, warehouse, HOURLY_QUALITY, interval)


def keep_city_kpis(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily order count, revenue and mean rating per normalized city in `live_city_kpis`.

    Only orders that would be loaded as facts are counted. A late order updates the row for its
    order date.
    """

    def update_kpis(messages: DataFrame, batch_id: int) -> None:
        orders = normalize_text(messages, ["city"]).withColumns(cast_measures())
        batch_totals = orders.groupBy(*CITY_SUMS.keys).agg(
            F.count("*").alias("total_orders"),
            F.sum("price_inr").alias("total_revenue"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rated_orders"),
        )
        running_totals = CITY_SUMS.add(warehouse, batch_totals, batch_id)
        kpis = running_totals.withColumn(
            "avg_rating", safe_divide("rating_sum", "rated_orders")
        )
        CITY_KPIS.upsert(warehouse, kpis.drop("rating_sum", "rated_orders"))

    return apply_new_orders(
        feed.filter(is_loadable()), warehouse, CITY_KPIS.name, update_kpis, interval
    )


def keep_leaderboard(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None, n: int = 3
) -> StreamingQuery:
    """Maintain each city's top `n` restaurants by distinct order count in `live_leaderboard`.

    Counts never decrease, so only the previous top `n` and the restaurants updated by the current
    batch need to be ranked.
    """
    keys = RESTAURANT_ORDERS.keys

    def update_leaderboard(messages: DataFrame, batch_id: int) -> None:
        counts = (
            normalize_text(messages, keys)
            .groupBy(*keys)
            .agg(F.count("*").alias("total_orders"))
        )
        candidates = RESTAURANT_ORDERS.add(warehouse, counts, batch_id)
        if warehouse.has(LEADERBOARD_TABLE):
            combined = candidates.unionByName(
                warehouse.read(LEADERBOARD_TABLE).drop("rn")
            )
            candidates = combined.groupBy(*keys).agg(
                F.max("total_orders").alias("total_orders")
            )
        top_restaurants = top_n_per_group(
            candidates, ["city"], "total_orders", "restaurant_name", n
        )
        warehouse.replace(LEADERBOARD_TABLE, top_restaurants)

    orders = feed.filter(~has_null_key())
    return apply_new_orders(
        orders, warehouse, LEADERBOARD_TABLE, update_leaderboard, interval
    )


def keep_latest_menu(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest price and rating per city, restaurant and dish in `live_menu`.

    The latest record is chosen by `order_date`, then `message_id`, so a late-arriving older order
    never overwrites a newer one. Orders without a price or dated after their arrival are ignored.
    """
    keys = MENU.keys
    valid_orders = feed.dropna(subset=[*keys, "price_inr"]).filter(
        "order_date <= date(received_at)"
    )
    latest = F.max(F.struct("order_date", "message_id", *MEASURE_COLUMNS)).alias(
        "latest"
    )
    items = (
        normalize_text(valid_orders, keys)
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "latest.*")
    )
    menu = items.select(*keys, "message_id", "order_date", *MEASURE_COLUMNS)
    return upsert_stream(menu, warehouse, MENU, interval)
