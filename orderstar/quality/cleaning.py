"""Duplicate detection and deduplication for orders.

Orders have no id, so two rows are duplicates if all ten columns match. The comparison is null-safe
and uses unrounded numbers and normalized text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.text import normalize_text
from orderstar.operators.concurrency import run_concurrently
from orderstar.quality.spellings import (
    canonicalize_text,
    build_spelling_map,
    apply_spelling_map,
)
from orderstar.schema import ORDER_COLUMNS
from orderstar.sources.scratch import materialize


def duplicate_groups(
    df: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Return each group of exact duplicates on `columns`, with its `duplicate_count`."""
    counts = df.groupBy(*columns).agg(F.count("*").alias("duplicate_count"))
    return counts.filter("duplicate_count > 1")


def deduplicate(df: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Drop exact duplicates on `columns`. Include the order id in `columns` if the data has one."""
    return df.dropDuplicates(list(columns))


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find duplicate orders across spelling variants and return them in canonical spelling.

    Rows are grouped on normalized text, so only the few duplicate groups need canonicalizing.
    """
    duplicates, spelling_map = run_concurrently(
        orders.sparkSession,
        lambda: materialize(duplicate_groups(normalize_text(orders))),
        lambda: materialize(build_spelling_map(orders)),
    )
    return apply_spelling_map(duplicates, spelling_map)


def clean(orders: DataFrame) -> DataFrame:
    """Canonicalize spellings and deduplicate. Nulls, blanks and oversized values are kept."""
    return deduplicate(canonicalize_text(orders))
