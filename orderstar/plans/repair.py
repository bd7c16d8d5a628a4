"""Key integrity repair for a stored star when no source data is available for a rebuild."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.concurrency import run_concurrently
from orderstar.operators.joins import Lookup, join_lookups, find_new_keys
from orderstar.schema import (
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_TABLE,
    FOREIGN_KEYS,
    Dimension,
)
from orderstar.sources.scratch import materialize, scratch_scope
from orderstar.sources.warehouse import Warehouse
from orderstar.star.integrity import require_valid_keys
from orderstar.star.model import Star
from orderstar.star.storage import read_star

REPAIR_LOG_TABLE = "key_repairs"
REPAIR_LOG_SCHEMA = "order_id bigint, column_name string, old_id bigint, new_id bigint"


def repair_keys(warehouse: Warehouse) -> Star:
    """Deduplicate dimensions, set orphaned foreign keys to null and return the repaired star.

    Dimension rows are duplicates if their date, or all their normalized labels, match under
    null-safe equality. The smallest id is kept and facts are remapped to it. No orders are dropped,
    and every changed key is logged in `key_repairs` with its old value.

    Nothing is replaced until all six tables are staged and their keys validated. The fact table is
    published first because it is also valid against the old dimensions. The star therefore stays
    consistent after a failure, and rerunning the job completes the repair.
    """
    spark = warehouse.spark
    star = read_star(warehouse)
    with scratch_scope(spark):
        id_maps = run_concurrently(
            spark, *(partial(_build_canonical_id_map, star, dim) for dim in DIMENSIONS)
        )
        lookups = (Lookup(table, [key]) for table, key in zip(id_maps, FOREIGN_KEYS))
        joined = materialize(join_lookups(star.facts, *lookups, how="left"))
        remapped = joined.withColumns(
            {key: F.col(f"new_{key}") for key in FOREIGN_KEYS}
        )
        repaired = {FACT_TABLE: remapped.select(*FACT_COLUMNS)}
        for dimension, table, key in zip(DIMENSIONS, id_maps, FOREIGN_KEYS):
            duplicates = table.filter(f"{key} != new_{key}")
            repaired[dimension.table] = star.members(dimension).join(
                duplicates, key, "left_anti"
            )

        staging_tasks = (
            partial(warehouse.stage, table, df) for table, df in repaired.items()
        )
        staged = run_concurrently(spark, *staging_tasks)
        require_valid_keys(Star.of(**dict(zip(repaired, staged))))
        _log_key_repairs(warehouse, joined)
    for table in repaired:
        warehouse.publish(table)
    return read_star(warehouse)


def get_facts_with_repair_counts(warehouse: Warehouse) -> DataFrame:
    """Return each fact with counts of its foreign keys that were remapped or set to null."""
    repair_log = warehouse.read(REPAIR_LOG_TABLE)
    counts = repair_log.groupBy("order_id").agg(
        F.count("new_id").cast("int").alias("merged_keys"),
        F.count_if(F.isnull("new_id")).cast("int").alias("cleared_keys"),
    )
    facts = read_star(warehouse).facts.join(counts, "order_id", "left")
    return facts.fillna(0, ["merged_keys", "cleared_keys"])


def _build_canonical_id_map(star: Star, dimension: Dimension) -> DataFrame:
    """Map each dimension id to `new_<id>`, the smallest id with the same normalized natural key."""
    key = dimension.id_column
    natural_key = F.struct(*dimension.natural_key).alias("name")
    members = star.folded_keys(dimension).select(key, natural_key)
    canonical_ids = members.groupBy("name").agg(F.min(key).alias(f"new_{key}"))
    return materialize(
        join_lookups(members, Lookup(canonical_ids, ["name"], members)).drop("name")
    )


def _log_key_repairs(warehouse: Warehouse, joined: DataFrame) -> None:
    key_structs = (
        F.expr(f"struct('{key}' AS column_name, {key} AS old_id, new_{key} AS new_id)")
        for key in FOREIGN_KEYS
    )
    changes = joined.select("order_id", F.inline(F.array(*key_structs))).filter(
        "NOT old_id <=> new_id"
    )
    warehouse.create(REPAIR_LOG_TABLE, REPAIR_LOG_SCHEMA)
    new_changes = find_new_keys(
        warehouse.read(REPAIR_LOG_TABLE), changes, changes.columns
    )
    warehouse.append(REPAIR_LOG_TABLE, new_changes)
