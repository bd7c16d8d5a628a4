"""Readers for a dataset directory, which has one `<table>.parquet` file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from orderstar.schema import (
    EXPORT_LINE_SCHEMA,
    FACT_SCHEMA,
    FEED_SCHEMA,
    LISTING_SCHEMA,
    ORDER_SCHEMA,
    STAR_SCHEMAS,
)
from orderstar.star.model import Star


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the imported flat orders, before any cleaning."""
    return _read_table(spark, data_dir, "raw_orders", ORDER_SCHEMA)


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports pending import, one row per line."""
    return _read_table(spark, data_dir, "order_export_lines", EXPORT_LINE_SCHEMA)


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order message log."""
    return _read_table(spark, data_dir, "order_feed", FEED_SCHEMA)


def staged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact rows staged for insertion into the stored star schema."""
    return _read_table(spark, data_dir, "staged_facts", FACT_SCHEMA)


def menu_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read dish names as entered by restaurants, one row per menu entry."""
    return _read_table(spark, data_dir, "menu_listings", LISTING_SCHEMA)


def read_stored_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the historical star schema from the dataset's `hist_<table>` tables."""
    return Star(
        lambda table: _read_table(spark, data_dir, f"hist_{table}", STAR_SCHEMAS[table])
    )


def _read_table(
    spark: SparkSession, data_dir: str, table: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")
