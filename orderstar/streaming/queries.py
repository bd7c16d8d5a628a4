"""Streaming jobs that read the order feed from a dataset directory.

Each job processes the entire feed in its own scratch warehouse and returns the resulting table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderstar.functions.text import normalize_text
from orderstar.sources.warehouse import Warehouse
from orderstar.star.facts import flat_orders
from orderstar.star.storage import read_star
from orderstar.streaming import live_tables as live
from orderstar.streaming.appends import BATCH_COLUMNS
from orderstar.streaming.feed import read_feed
from orderstar.streaming.star_load import keep_star_loaded


def stream_deduplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated orders from the feed."""
    warehouse = _run_stream_to_completion(spark, data_dir, live.keep_distinct_orders)
    return warehouse.read(live.ORDERS_TABLE).drop(*BATCH_COLUMNS)


def stream_quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of feed messages with nulls, blanks or late orders."""
    return live.HOURLY_QUALITY.read(
        _run_stream_to_completion(spark, data_dir, live.keep_hourly_quality)
    )


def stream_daily_city_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's order count, revenue and mean rating per day and city."""
    return live.CITY_KPIS.read(
        _run_stream_to_completion(spark, data_dir, live.keep_city_kpis)
    )


def stream_top_restaurants_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's top three restaurants per city by order count."""
    return _run_stream_to_completion(spark, data_dir, live.keep_leaderboard).read(
        live.LEADERBOARD_TABLE
    )


def stream_latest_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price and rating per city, restaurant and dish."""
    return live.MENU.read(
        _run_stream_to_completion(spark, data_dir, live.keep_latest_menu)
    )


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star schema from the feed and return its facts with dates and normalized labels."""
    return normalize_text(
        flat_orders(
            read_star(_run_stream_to_completion(spark, data_dir, keep_star_loaded))
        )
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[Warehouse, DataFrame], StreamingQuery],
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    # A streaming source path cannot be a single file, but a glob matches a file or a directory.
    start_query(
        warehouse, read_feed(spark, f"{data_dir}/{{order_feed.parquet}}")
    ).awaitTermination()
    return warehouse
