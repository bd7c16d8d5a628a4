"""Ingestion jobs that import, validate and clean the raw order table before modelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.concurrency import run_concurrently
from orderstar.operators.partitioning import compact_partitions
from orderstar.quality.checks import (
    WHOLE_ROW,
    blank_rows,
    count_violations,
    count_missing_keys,
    count_missing_measures,
)
from orderstar.quality.cleaning import clean, find_duplicate_orders
from orderstar.quality.losses import materialize_invalid_rows
from orderstar.schema import RAW_TABLE
from orderstar.sources.exports import (
    audit_files,
    get_invalid_lines,
    get_valid_orders,
    read_exports,
)
from orderstar.sources.scratch import scratch_scope
from orderstar.sources.warehouse import Warehouse

BAD_LINES_TABLE = "quarantined_lines"
IMPORT_AUDIT_TABLE = "import_audit"
BLANK_ROWS_TABLE = "blank_orders"
DUPLICATES_TABLE = "duplicate_orders"
VALIDATION_TABLE = "validation_summary"


def import_exports(
    warehouse: Warehouse, path: str, by_header: bool = True
) -> DataFrame:
    """Overwrite the raw order table with the valid CSV lines under `path` and return it.

    Columns are matched by header name in any order, and a file whose header lacks the expected
    names is rejected. If `by_header` is False, columns are read by position.
    """
    with scratch_scope(warehouse.spark):
        return import_parsed_lines(
            warehouse, read_exports(warehouse.spark, path, by_header=by_header)
        )


def import_parsed_lines(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    """Overwrite the raw order table with the valid lines in `parsed` and return it.

    Invalid lines are written to `quarantined_lines` with their file and line number. Per-file
    counts are written to `import_audit`, so that a corrupt export can be requested again.
    """
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(RAW_TABLE, get_valid_orders(parsed)),
        lambda: warehouse.replace(
            BAD_LINES_TABLE, compact_partitions(get_invalid_lines(parsed))
        ),
        lambda: warehouse.replace(IMPORT_AUDIT_TABLE, audit_files(parsed)),
    )
    return warehouse.read(RAW_TABLE)


def validate(
    warehouse: Warehouse, orders: DataFrame, invalid_rows: DataFrame | None = None
) -> DataFrame:
    """Count the nulls, blanks and duplicates in `orders`, then write and return the summary.

    The offending rows are written to `blank_orders` and `duplicate_orders` for manual review.
    If available, pass the result of `materialize_invalid_rows(orders)` as `invalid_rows` to save
    a scan.
    """

    def write_blank_rows() -> DataFrame:
        df = materialize_invalid_rows(orders) if invalid_rows is None else invalid_rows
        warehouse.replace(BLANK_ROWS_TABLE, blank_rows(df))
        return df

    duplicate_checks = {
        ("duplicate_groups", WHOLE_ROW): F.lit(1),
        ("surplus_rows", WHOLE_ROW): F.col("duplicate_count") - 1,
    }
    with scratch_scope(warehouse.spark):
        duplicates, invalid_orders = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(DUPLICATES_TABLE, find_duplicate_orders(orders)),
            write_blank_rows,
        )
        summary = count_missing_keys(invalid_orders).union(
            count_missing_measures(orders)
        )
        summary = summary.union(count_violations(duplicates, duplicate_checks))
        return warehouse.replace(VALIDATION_TABLE, summary)


def clean_raw_table(warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw order table with its cleaned rows and return it.

    The old rows are kept until the new ones are fully written, so a failed run loses no data.
    """
    with scratch_scope(warehouse.spark):
        return warehouse.replace(RAW_TABLE, clean(warehouse.read(RAW_TABLE)))
