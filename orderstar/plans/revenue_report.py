"""A materialized running-revenue report, refreshed incrementally with late-arriving facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.joins import filter_new_rows
from orderstar.plans.increments import read_inserted_facts
from orderstar.reports.trends import with_running_revenue
from orderstar.schema import FACT_COLUMNS, FACT_SCHEMA, REVENUE_TYPE
from orderstar.sources.scratch import materialize, scratch_scope
from orderstar.sources.warehouse import Warehouse
from orderstar.star.integrity import INSERTED, validate_staged_facts
from orderstar.star.model import Star
from orderstar.star.totals import sum_revenue_by, aggregate_by

REPORT_TABLE = "revenue_report"
BASELINE_TABLE = "revenue_report_baseline"
BASELINE_BATCHES_TABLE = "revenue_report_baseline_batches"
LATE_FACTS_TABLE = "revenue_report_late_facts"


def store_revenue_report(warehouse: Warehouse, star: Star) -> DataFrame:
    """Rebuild the baseline and the report from the star's facts, and return the report."""
    warehouse.stage(BASELINE_TABLE, sum_revenue_by(star, "year", "month"))
    # Drop the old baseline first so that a failure cannot leave it out of sync with the late facts.
    warehouse.drop(BASELINE_TABLE)
    warehouse.drop(LATE_FACTS_TABLE)
    warehouse.replace(
        BASELINE_BATCHES_TABLE,
        read_inserted_facts(warehouse).select("batch").distinct(),
    )
    warehouse.publish(BASELINE_TABLE)
    return warehouse.replace(
        REPORT_TABLE, with_running_revenue(_read_baseline(warehouse))
    )


def refresh_revenue_report(
    warehouse: Warehouse, star: Star, staged: DataFrame
) -> DataFrame:
    """Add staged facts that pass validation against `star` to the stored report and return it.

    Facts loaded into this warehouse by `insert_facts` since the baseline was built are also added,
    so the two jobs can run in either order. `added_orders` counts all these late-arriving facts.
    They are tracked by `order_id` to prevent double counting.
    """
    warehouse.create(LATE_FACTS_TABLE, FACT_SCHEMA)
    with scratch_scope(warehouse.spark):
        accepted = validate_staged_facts(star, staged).filter(
            F.col("status") == INSERTED
        )
        baseline_batches = warehouse.read(BASELINE_BATCHES_TABLE)
        inserted = read_inserted_facts(warehouse).join(
            baseline_batches, "batch", "left_anti"
        )
        incoming = (
            accepted.select(*FACT_COLUMNS)
            .union(inserted.select(*FACT_COLUMNS))
            .distinct()
        )
        new_facts = filter_new_rows(
            warehouse.read(LATE_FACTS_TABLE), materialize(incoming), "order_id"
        )
        warehouse.append(LATE_FACTS_TABLE, new_facts)
    late_totals = aggregate_by(
        star.with_tables(fact_orders=warehouse.read(LATE_FACTS_TABLE)),
        ["year", "month"],
        added_orders=F.count("*"),
        total_revenue=F.sum("price_inr"),
    )
    monthly_totals = (
        _read_baseline(warehouse)
        .unionByName(late_totals)
        .groupBy("year", "month")
        .agg(
            F.sum("added_orders").alias("added_orders"),
            F.sum("total_revenue").cast(REVENUE_TYPE).alias("total_revenue"),
        )
    )
    return warehouse.replace(REPORT_TABLE, with_running_revenue(monthly_totals))


def _read_baseline(warehouse: Warehouse) -> DataFrame:
    added_orders = F.lit(0).cast("bigint").alias("added_orders")
    return warehouse.read(BASELINE_TABLE).select(
        "year", "month", added_orders, "total_revenue"
    )
