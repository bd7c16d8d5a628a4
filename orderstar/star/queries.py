"""Build dimensions, look up fact keys and check key constraints for a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from orderstar.operators.numbering import add_sequential_ids
from orderstar.schema import CATEGORY, DATE, DISH, LOCATION, ORDER_COLUMNS, RESTAURANT
from orderstar.sources.datasets import (
    order_feed,
    raw_orders,
    staged_facts,
    read_stored_star,
)
from orderstar.star import facts, integrity
from orderstar.star.dimensions import build_dimension


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct raw order dates, with calendar attributes."""
    return build_dimension(raw_orders(spark, data_dir), DATE)


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from each (state, city, neighbourhood) in the raw orders."""
    return build_dimension(raw_orders(spark, data_dir), LOCATION)


def build_dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the restaurant dimension from the raw orders. Branches of a chain share one member."""
    return build_dimension(raw_orders(spark, data_dir), RESTAURANT)


def build_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the menu category dimension from the raw orders."""
    return build_dimension(raw_orders(spark, data_dir), CATEGORY)


def build_dim_dish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dish dimension from the raw orders, with one member per name across restaurants."""
    return build_dimension(raw_orders(spark, data_dir), DISH)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw orders and assign deterministic, consecutive ids."""
    return add_sequential_ids(
        raw_orders(spark, data_dir).distinct(), "order_id", ORDER_COLUMNS
    )


def lookup_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert feed orders to fact rows, dropping those with no match in the stored dimensions."""
    messages = order_feed(spark, data_dir).drop("received_at")
    return facts.lookup_fact_keys(messages, read_stored_star(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the star's key violations as if the staged facts were appended without validation."""
    star = read_stored_star(spark, data_dir)
    combined_facts = star.facts.unionByName(staged_facts(spark, data_dir))
    return integrity.key_violations(star.with_tables(fact_orders=combined_facts))


def unused_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored dimension members that no order references."""
    return integrity.find_unused_members(read_stored_star(spark, data_dir))
