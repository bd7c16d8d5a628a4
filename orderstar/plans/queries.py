"""Entry points that run the batch jobs against the tables in a dataset directory.

Each job runs in its own scratch warehouse and reads its result back from there, so the dataset is
never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.text import normalize_text
from orderstar.plans.full_analysis import analyse
from orderstar.plans.increments import insert_facts, merge_feed
from orderstar.plans.intake import clean_raw_table, validate
from orderstar.plans.publishing import export_orders, publish_reports
from orderstar.plans.rebuild import rebuild
from orderstar.plans.repair import get_facts_with_repair_counts, repair_keys
from orderstar.plans.revenue_report import refresh_revenue_report, store_revenue_report
from orderstar.schema import DISH, RAW_TABLE
from orderstar.sources.datasets import (
    order_feed,
    raw_orders,
    staged_facts,
    read_stored_star,
)
from orderstar.sources.warehouse import Warehouse
from orderstar.star.facts import flat_orders
from orderstar.star.storage import extend_dimension, write_star


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, blanks and duplicates in the raw orders."""
    return validate(Warehouse.scratch(spark), raw_orders(spark, data_dir))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a working copy of the raw orders in place and return it."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(RAW_TABLE, raw_orders(spark, data_dir))
    return clean_raw_table(warehouse)


def rebuild_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star from the raw orders and return its facts with their dates and labels."""
    return flat_orders(rebuild(Warehouse.scratch(spark), raw_orders(spark, data_dir)))


def run_full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw orders and return the row count per stage."""
    return analyse(Warehouse.scratch(spark), raw_orders(spark, data_dir))


def publish_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 19 reports from the stored star and return their row counts."""
    return publish_reports(Warehouse.scratch(spark), read_stored_star(spark, data_dir))


def export_flat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored star as denormalized orders partitioned by month and return them."""
    return export_orders(Warehouse.scratch(spark), read_stored_star(spark, data_dir))


def merge_feed_into_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the stored star; return new facts with normalized labels."""
    increment = merge_feed(
        _copy_stored_star(spark, data_dir), order_feed(spark, data_dir)
    )
    return normalize_text(flat_orders(increment))


def insert_staged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the staged facts into a copy of the stored star and return them with their status."""
    return insert_facts(
        _copy_stored_star(spark, data_dir), staged_facts(spark, data_dir), "staged"
    )


def upsert_dim_dish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend a copy of the dish dimension from the feed. New dishes have a null `stored_id`."""
    warehouse = Warehouse.scratch(spark)
    stored_dishes = read_stored_star(spark, data_dir).members(DISH)
    warehouse.replace(DISH.table, stored_dishes)
    extend_dimension(warehouse, DISH, order_feed(spark, data_dir))
    stored_ids = stored_dishes.select("dish_id", F.col("dish_id").alias("stored_id"))
    return warehouse.read(DISH.table).join(stored_ids, "dish_id", "left")


def refresh_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored star's running-revenue report and refresh it with the staged facts."""
    warehouse = Warehouse.scratch(spark)
    star = read_stored_star(spark, data_dir)
    store_revenue_report(warehouse, star)
    return refresh_revenue_report(warehouse, star, staged_facts(spark, data_dir))


def repair_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the stored star and return its facts with counts of changed keys."""
    warehouse = _copy_stored_star(spark, data_dir)
    repair_keys(warehouse)
    return get_facts_with_repair_counts(warehouse)


def _copy_stored_star(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    write_star(warehouse, read_stored_star(spark, data_dir))
    return warehouse
