"""Idempotent micro-batch appends: replaying a batch does not write duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.sources.compaction import compact
from orderstar.sources.warehouse import Warehouse

# Number of micro-batches per partition. Each partition is compacted once it is complete.
BATCHES_PER_GROUP = 100
BATCH_COLUMNS = ("batch_id", "batch_group")


def append_batch(
    warehouse: Warehouse, table: str, rows: DataFrame, batch_id: int
) -> None:
    """Append `rows` tagged with `BATCH_COLUMNS`, skipping any written by an earlier attempt."""
    batch_group = batch_id // BATCHES_PER_GROUP
    batch_values = (F.lit(value).cast("bigint") for value in (batch_id, batch_group))
    batch = rows.withColumns(dict(zip(BATCH_COLUMNS, batch_values)))
    warehouse.create_like(table, batch, ["batch_group"])
    compact_when_due(warehouse, table, batch_id)
    existing = warehouse.read(table).filter(
        f"batch_group = {batch_group} AND batch_id = {batch_id}"
    )
    warehouse.append(table, batch if existing.isEmpty() else batch.exceptAll(existing))


def compact_when_due(warehouse: Warehouse, table: str, batch_id: int) -> None:
    """Compact small files at the start of a batch group. Call before the batch reads the table."""
    if batch_id and batch_id % BATCHES_PER_GROUP == 0:
        compact(warehouse, table)
