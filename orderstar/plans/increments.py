"""Append-only incremental loads into an existing star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.rules import is_loadable
from orderstar.operators.concurrency import run_concurrently
from orderstar.operators.joins import find_new_keys, filter_new_rows
from orderstar.operators.numbering import add_sequential_ids
from orderstar.operators.partitioning import compact_partitions
from orderstar.quality.losses import get_unloadable_rows
from orderstar.schema import (
    DATE,
    FACT_COLUMNS,
    FACT_SCHEMA,
    FACT_TABLE,
    FOREIGN_KEYS,
    ORDER_COLUMNS,
)
from orderstar.sources.scratch import materialize, scratch_scope
from orderstar.sources.warehouse import Warehouse
from orderstar.star.facts import (
    FACT_CONTENT_COLUMNS,
    remap_facts_to_canonical_ids,
    lookup_fact_keys,
)
from orderstar.star.integrity import INSERTED, validate_staged_facts
from orderstar.star.model import Star
from orderstar.star.storage import extend_dimensions, read_star

QUARANTINED_MESSAGES_TABLE = "quarantined_messages"
QUARANTINED_FACTS_TABLE = "quarantined_facts"
INSERT_LOG_TABLE = "fact_insert_log"


def merge_feed(warehouse: Warehouse, feed: DataFrame) -> Star:
    """Append new orders from `feed` and return the star with only the appended facts.

    An order is skipped if an existing fact has the same date, normalized labels and rounded
    measures. Unloadable messages are written to `quarantined_messages`. Every step is idempotent,
    so rerunning the job, even after a failure, creates no duplicates.
    """
    max_ids = warehouse.maxima(FACT_TABLE, ("order_id", *FOREIGN_KEYS))
    last_order_id = max_ids.order_id or 0
    with scratch_scope(warehouse.spark):
        orders, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(feed.filter(is_loadable()).select(*ORDER_COLUMNS)),
            lambda: _quarantine_messages(warehouse, get_unloadable_rows(feed)),
        )
        # Reserve ids referenced by facts so that orphaned facts cannot join to new dimension rows.
        extend_dimensions(warehouse, orders, reserved=max_ids.asDict())
        star = read_star(warehouse)
        incoming_facts = materialize(lookup_fact_keys(orders, star))
        existing_facts = remap_facts_to_canonical_ids(
            _prune_facts_by_order_dates(orders, star)
        )
        new_facts = find_new_keys(existing_facts, incoming_facts, FACT_CONTENT_COLUMNS)
        warehouse.append(
            FACT_TABLE, add_sequential_ids(new_facts, "order_id", after=last_order_id)
        )
    merged = read_star(warehouse)
    return merged.with_tables(
        fact_orders=merged.facts.filter(F.col("order_id") > last_order_id)
    )


def insert_facts(warehouse: Warehouse, staged: DataFrame, batch: str) -> DataFrame:
    """Insert staged rows that satisfy the key constraints; return all rows with their `status`.

    `batch` identifies the load. Its validation results are logged once, before any fact is written,
    so a retry only completes unfinished work. Rejected rows are written to `quarantined_facts`;
    submit corrections under a new batch name.
    """
    if not batch:
        raise ValueError("batch must name the delivery")

    def read_batch_log() -> DataFrame:
        return warehouse.read(INSERT_LOG_TABLE).filter(F.col("batch") == batch)

    is_first_attempt = not warehouse.has(INSERT_LOG_TABLE) or read_batch_log().isEmpty()
    if is_first_attempt:
        with scratch_scope(warehouse.spark):
            validated = validate_staged_facts(read_star(warehouse), staged)
            validated = validated.withColumn("batch", F.lit(batch))
            warehouse.overwrite_partitions(INSERT_LOG_TABLE, validated, ["batch"])
    elif not find_new_keys(read_batch_log(), staged, FACT_COLUMNS).isEmpty():
        raise ValueError(f"batch {batch!r} was already applied with other rows")
    batch_log = read_batch_log()
    accepted = batch_log.filter(F.col("status") == INSERTED).select(*FACT_COLUMNS)
    if not is_first_attempt:
        accepted = filter_new_rows(warehouse.read(FACT_TABLE), accepted, "order_id")
    rejected = compact_partitions(batch_log.filter(F.col("status") != INSERTED))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(FACT_TABLE, accepted),
        lambda: warehouse.overwrite_partitions(
            QUARANTINED_FACTS_TABLE, rejected, ["batch"]
        ),
    )
    return batch_log.drop("batch")


def read_inserted_facts(warehouse: Warehouse) -> DataFrame:
    """Return all rows accepted by `insert_facts`, with their `batch`."""
    warehouse.create(
        INSERT_LOG_TABLE, f"{FACT_SCHEMA}, status string, batch string", ["batch"]
    )
    return (
        warehouse.read(INSERT_LOG_TABLE)
        .filter(F.col("status") == INSERTED)
        .drop("status")
    )


def _quarantine_messages(warehouse: Warehouse, rejected: DataFrame) -> None:
    warehouse.create(QUARANTINED_MESSAGES_TABLE, rejected.schema.toDDL())
    new_rows = find_new_keys(
        warehouse.read(QUARANTINED_MESSAGES_TABLE), rejected, rejected.columns
    )
    warehouse.append(QUARANTINED_MESSAGES_TABLE, new_rows)


def _prune_facts_by_order_dates(orders: DataFrame, star: Star) -> Star:
    """Return the star with its facts filtered to the dates present in `orders`.

    The date dimension bounds the number of ids collected. Filtering on a literal list allows
    predicate pushdown, so the scan skips files for other dates.
    """
    dates = star.natural_keys(DATE).join(
        orders.select("order_date").distinct(), "order_date"
    )
    date_ids = [row.date_id for row in dates.collect()]
    return star.with_tables(
        fact_orders=star.facts.filter(F.col("date_id").isin(date_ids))
    )
