"""The jobs that hand a star's content to other people and tools."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.concurrency import run_concurrently
from orderstar.reports.pack import REPORT_GROUPS, REPORTS, Report, ReportGroup
from orderstar.sources.scratch import scratch_scope
from orderstar.sources.warehouse import Warehouse
from orderstar.star.facts import flat_orders
from orderstar.star.model import Star
from orderstar.star.totals import preaggregate_facts

EXPORT_TABLE = "flat_orders"
EXPORT_PARTITION_COLUMNS = ("order_year", "order_month")
UNDATED = "undated"


def publish_reports(warehouse: Warehouse, star: Star) -> DataFrame:
    """Store each of the 19 reports as a table of its name; return (`report`, `row_count`).

    The facts are read four times, a few columns each, into summaries that the reports share. No
    earlier result is replaced until all the new ones are written.
    """

    def stage(report: Report, summary: Star) -> None:
        warehouse.stage(report.__name__, report(summary))

    def stage_group(group: ReportGroup) -> None:
        summary = preaggregate_facts(star, group.keys, group.summed)
        run_concurrently(
            warehouse.spark, *(partial(stage, each, summary) for each in group.reports)
        )

    with scratch_scope(warehouse.spark):
        run_concurrently(
            warehouse.spark, *(partial(stage_group, group) for group in REPORT_GROUPS)
        )
    for name in REPORTS:
        warehouse.publish(name)
    return count_table_rows({name: warehouse.read(name) for name in REPORTS}, "report")


def export_orders(warehouse: Warehouse, star: Star) -> DataFrame:
    """Export the star as flat, labelled orders, replacing any earlier export, and return them.

    The table `flat_orders` is plain Parquet in folders such as `order_year=2023/order_month=04`,
    with one more folder for undated orders. The rows are gathered by month first, so the number of
    files follows the size of the data, not the number of tasks that read it.
    """
    folders = {
        folder: F.coalesce(F.date_format("order_date", pattern), F.lit(UNDATED))
        for folder, pattern in zip(EXPORT_PARTITION_COLUMNS, ("yyyy", "MM"))
    }
    with scratch_scope(warehouse.spark):
        orders = (
            flat_orders(star)
            .withColumns(folders)
            .hint("rebalance", *EXPORT_PARTITION_COLUMNS)
        )
        return warehouse.replace(EXPORT_TABLE, orders, EXPORT_PARTITION_COLUMNS).drop(
            *EXPORT_PARTITION_COLUMNS
        )


def count_table_rows(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """A row per table with its name and its `row_count`."""
    counts = (
        rows.agg(F.lit(name).alias(name_column), F.count("*").alias("row_count"))
        for name, rows in tables.items()
    )
    return reduce(DataFrame.union, counts)
