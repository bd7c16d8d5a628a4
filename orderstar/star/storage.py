"""Read and write the star schema tables in a warehouse."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.concurrency import run_concurrently
from orderstar.schema import (
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_TABLE,
    STAR_TABLES,
    Dimension,
)
from orderstar.sources.scratch import scratch_scope
from orderstar.sources.warehouse import Warehouse
from orderstar.star.dimensions import build_new_members
from orderstar.star.model import Star


def read_star(warehouse: Warehouse) -> Star:
    """Return the star stored in `warehouse`."""

    def load_table(table: str) -> DataFrame:
        df = warehouse.read(table)
        return df.select(*FACT_COLUMNS) if table == FACT_TABLE else df

    return Star(load_table)


def write_star(warehouse: Warehouse, star: Star) -> Star:
    """Write `star` unchanged, replacing the warehouse's existing star, and read it back."""
    tasks = (
        partial(warehouse.stage, table, star.table(table)) for table in STAR_TABLES
    )
    run_concurrently(warehouse.spark, *tasks)
    return publish_star(warehouse)


def publish_star(warehouse: Warehouse) -> Star:
    """Replace the existing star with the six staged tables.

    The fact table is dropped first and published last. Whenever it exists, all six tables are
    consistent, so no report can join new dimension ids to old facts.
    """
    reset_star(warehouse)
    for table in STAR_TABLES:
        warehouse.publish(table)
    return read_star(warehouse)


def reset_star(warehouse: Warehouse) -> None:
    """Drop the fact table and then the dimensions. Other tables are not affected."""
    for table in reversed(STAR_TABLES):
        warehouse.drop(table)


def extend_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    orders: DataFrame,
    reserved_up_to: int | None = None,
) -> None:
    """Append the new members found in `orders`. Existing members and their ids never change.

    New ids start after the maximum existing id or `reserved_up_to`, whichever is larger.
    """
    star = read_star(warehouse)
    max_id_expr = F.zeroifnull(
        F.greatest(F.max(dimension.id_column), F.lit(reserved_up_to))
    )
    max_id = star.members(dimension).agg(max_id_expr).first()[0]
    with scratch_scope(warehouse.spark):
        new_members = build_new_members(star, dimension, orders, max_id)
        if not new_members.isEmpty():
            warehouse.append(dimension.table, new_members)


def extend_dimensions(
    warehouse: Warehouse,
    orders: DataFrame,
    reserved: Mapping[str, int | None] | None = None,
) -> None:
    """Extend all five dimensions. `reserved` maps each id column to its highest reserved id."""
    reserved = reserved or {}
    tasks = (
        partial(
            extend_dimension,
            warehouse,
            dimension,
            orders,
            reserved.get(dimension.id_column),
        )
        for dimension in DIMENSIONS
    )
    run_concurrently(warehouse.spark, *tasks)
