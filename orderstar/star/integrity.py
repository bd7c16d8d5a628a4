"""Validate the star's primary and foreign key constraints, which Parquet does not enforce.

As in a relational database, a null foreign key is allowed.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.joins import Lookup, join_lookups, prefilter_by_batch_keys
from orderstar.schema import DIMENSIONS, FACT_COLUMNS, FACT_TABLE, FOREIGN_KEYS
from orderstar.star.model import Star

INSERTED = "inserted"

# Maps each primary key column to its table.
PRIMARY_KEYS = {
    "order_id": FACT_TABLE,
    **{dimension.id_column: dimension.table for dimension in DIMENSIONS},
}


class KeyViolationError(Exception):
    """Raised when a star violates a primary or foreign key constraint."""


def key_violations(star: Star) -> DataFrame:
    """Return (`table_name`, `column_name`, `kind`, `violations`) for each of the eleven keys.

    Primary key violations are rows with a null id and duplicates beyond an id's first row. Foreign
    key violations are facts with no matching dimension member.
    """
    pk_violations = F.when(F.isnull("id"), F.col("owners")).when(
        F.col("owners") > 1, F.col("owners") - 1
    )
    fk_violations = F.when(F.isnotnull("id") & (F.col("owners") == 0), F.col("users"))
    keys = [
        (table, column, "primary", pk_violations)
        for column, table in PRIMARY_KEYS.items()
    ]
    keys += [(FACT_TABLE, column, "foreign", fk_violations) for column in FOREIGN_KEYS]
    results = (
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(key_type).alias("kind"),
            F.zeroifnull(F.sum(F.when(F.col("id_column") == column, count))).alias(
                "violations"
            ),
        )
        for table, column, key_type, count in keys
    )
    totals = _count_id_usage(star, *PRIMARY_KEYS).agg(
        F.array(*results).alias("findings")
    )
    return totals.select(F.inline("findings"))


def require_valid_keys(star: Star) -> None:
    """Raise `KeyViolationError` if any of the eleven key constraints is violated."""
    violated_keys = key_violations(star).filter("violations > 0").collect()
    if violated_keys:
        raise KeyViolationError(
            "; ".join(
                f"{key.violations} rows break the {key.kind} key {key.table_name}.{key.column_name}"
                for key in violated_keys
            )
        )


def get_primary_key_stats(star: Star) -> DataFrame:
    """Return each table's `row_count`, `distinct_ids` and `max_id`, all equal if ids are 1..n."""
    table_stats = (
        star.table(table).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(column).alias("distinct_ids"),
            F.zeroifnull(F.max(column)).alias("max_id"),
        )
        for column, table in PRIMARY_KEYS.items()
    )
    return reduce(DataFrame.union, table_stats)


def find_unused_members(star: Star) -> DataFrame:
    """Return (`dimension`, `member_id`) for each dimension member that no fact references."""
    unused = _count_id_usage(star, *FOREIGN_KEYS).filter("users = 0")
    dimension = F.regexp_replace("id_column", "_id$", "")
    return unused.select(dimension.alias("dimension"), F.col("id").alias("member_id"))


def validate_staged_facts(star: Star, staged: DataFrame) -> DataFrame:
    """Deduplicate the staged rows and assign each the first insert `status` that applies.

    - "null_key": the order_id is null.
    - "existing_key": the order_id is already in the fact table.
    - "repeated_key": a different staged row has the same order_id.
    - "missing_parent": a foreign key has no matching dimension member.
    - "inserted": the row passes all checks.
    """
    facts = staged.select(*FACT_COLUMNS).distinct()
    existing_ids = prefilter_by_batch_keys(
        star.facts.select("order_id"), staged, ["order_id"]
    )
    id_counts = facts.groupBy("order_id").agg(F.count("*").alias("claims"))
    conflicts = id_counts.join(
        existing_ids.withColumn("stored", F.lit(True)), "order_id", "left"
    )
    lookups = [
        Lookup(
            conflicts.filter("stored OR claims > 1"), ["order_id"], derived_from=staged
        )
    ]
    for dimension in DIMENSIONS:
        key = dimension.id_column
        parent_keys = star.members(dimension).select(
            key, F.lit(True).alias(f"{key}_found")
        )
        lookups.append(Lookup(parent_keys, [key]))

    is_orphan = reduce(
        or_, (F.isnotnull(key) & F.isnull(f"{key}_found") for key in FOREIGN_KEYS)
    )
    status = (
        F.when(F.isnull("order_id"), "null_key")
        .when(F.col("stored"), "existing_key")
        .when(F.col("claims") > 1, "repeated_key")
        .when(is_orphan, "missing_parent")
        .otherwise(INSERTED)
    )
    return join_lookups(facts, *lookups, how="left").select(
        *FACT_COLUMNS, status.alias("status")
    )


def _count_id_usage(star: Star, *id_columns: str) -> DataFrame:
    """Count primary key (`owners`) and foreign key (`users`) occurrences per `id_column` and `id`.

    Uses an aggregation instead of a join, so skewed ids are pre-aggregated before the shuffle.
    """

    def count_usage(column: str) -> DataFrame:
        ids = star.table(PRIMARY_KEYS[column]).selectExpr(
            f"{column} id", "1 owns", "0 uses"
        )
        if column in FOREIGN_KEYS:
            ids = ids.union(star.facts.selectExpr(column, "0", "1"))
        agg_exprs = F.sum("owns").alias("owners"), F.sum("uses").alias("users")
        return ids.groupBy("id").agg(*agg_exprs).withColumn("id_column", F.lit(column))

    return reduce(DataFrame.union, map(count_usage, id_columns))
