"""Entry points for data quality checks on the raw orders and exports in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from orderstar.quality import checks, cleaning, losses, spellings
from orderstar.sources import exports
from orderstar.sources.datasets import read_export_lines, raw_orders


def preview_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of up to 100 raw orders."""
    return checks.preview(raw_orders(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column."""
    return checks.null_counts(raw_orders(spark, data_dir))


def blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw orders with a blank label."""
    return checks.blank_rows(raw_orders(spark, data_dir))


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per column that exceed the star schema's length or range limits."""
    return checks.type_violations(raw_orders(spark, data_dir))


def conflicting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that differ from another only in price, rating or rating count."""
    return checks.conflicting_orders(raw_orders(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate orders with their occurrence counts."""
    return cleaning.find_duplicate_orders(raw_orders(spark, data_dir))


def canonical_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spelling variant with its canonical spelling."""
    return spellings.find_spelling_variants(raw_orders(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned orders excluded from the fact table because of a null key."""
    return losses.rejected_rows(raw_orders(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row counts and revenue for the raw orders by load outcome."""
    return losses.load_reconciliation(raw_orders(spark, data_dir))


def import_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines, malformed lines and lines with type errors in each export file."""
    parsed = exports.parse_lines(read_export_lines(spark, data_dir))
    return exports.audit_files(parsed).drop("has_header")
