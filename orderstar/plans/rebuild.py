"""Full rebuild of the star schema from raw orders."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.rules import UNFIT
from orderstar.operators.concurrency import run_concurrently
from orderstar.quality.losses import get_unloadable_orders
from orderstar.schema import DIMENSIONS, FACT_TABLE, Dimension
from orderstar.sources.scratch import scratch_scope
from orderstar.sources.warehouse import Warehouse
from orderstar.star.dimensions import build_dimension_with_counts
from orderstar.star.facts import build_facts
from orderstar.star.integrity import require_valid_keys
from orderstar.star.model import Star
from orderstar.star.storage import publish_star

QUARANTINE_TABLE = "quarantined_orders"


def rebuild(
    warehouse: Warehouse, raw: DataFrame, invalid_rows: DataFrame | None = None
) -> Star:
    """Rebuild the warehouse's star from `raw` and return it.

    Each distinct order becomes a fact, except that orders with a type violation or a null key are
    written to `quarantined_orders`. Labels from orders with a null key are still loaded into the
    dimensions. If available, pass the result of `materialize_invalid_rows(raw)` as `invalid_rows`
    to save a scan.

    All six tables are staged and their keys validated while the previous star remains available.
    To recover from a failure at any point, rerun the job.
    """
    quarantined = warehouse.stage(
        QUARANTINE_TABLE,
        get_unloadable_orders(raw if invalid_rows is None else invalid_rows),
    )
    type_violations = quarantined.filter(F.col("reason") == UNFIT)
    staged, dims_with_counts = {}, {}

    def stage_dimension(dimension: Dimension) -> None:
        members = dims_with_counts[dimension.table] = build_dimension_with_counts(
            raw, dimension, set_aside=type_violations
        )
        staged[dimension.table] = warehouse.stage(
            dimension.table, members.drop("count")
        )

    with scratch_scope(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            *(partial(stage_dimension, dimension) for dimension in DIMENSIONS)
        )
        staged[FACT_TABLE] = warehouse.stage(
            FACT_TABLE, build_facts(raw, Star.of(**dims_with_counts))
        )
    require_valid_keys(Star.of(**staged))
    warehouse.publish(QUARANTINE_TABLE)
    return publish_star(warehouse)
