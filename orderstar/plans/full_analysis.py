"""Entry points for the end-to-end analysis pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.rules import NULL_KEY, UNFIT
from orderstar.plans.intake import (
    BLANK_ROWS_TABLE,
    DUPLICATES_TABLE,
    import_parsed_lines,
    validate,
)
from orderstar.plans.publishing import publish_reports, count_table_rows
from orderstar.plans.rebuild import QUARANTINE_TABLE, rebuild
from orderstar.quality.losses import materialize_invalid_rows
from orderstar.reports.kpis import compute_kpis
from orderstar.schema import STAR_TABLES
from orderstar.sources.exports import PADDED_LAYOUT, read_exports
from orderstar.sources.scratch import scratch_scope
from orderstar.sources.warehouse import Warehouse


def analyse(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Validate and clean `raw_df`, rebuild the warehouse's star schema and publish the 19 reports.

    Returns the `row_count` of each `stage` for reconciliation. The clean count comes from
    validation; the unfit, rejected (null key) and fact counts come from the rebuild. If those three
    do not sum to the clean count, an order has been lost.
    """
    with scratch_scope(warehouse.spark):
        invalid_df = materialize_invalid_rows(raw_df)
        summary = validate(warehouse, raw_df, invalid_df)
        star = rebuild(warehouse, raw_df, invalid_df)
    publish_reports(warehouse, star)

    quarantine_df = warehouse.read(QUARANTINE_TABLE)
    stages = {
        "raw": raw_df,
        "blank": warehouse.read(BLANK_ROWS_TABLE),
        "duplicate_groups": warehouse.read(DUPLICATES_TABLE),
        "clean": raw_df,
        "unfit": quarantine_df.filter(F.col("reason") == UNFIT),
        "rejected": quarantine_df.filter(F.col("reason") == NULL_KEY),
        **{table: star.table(table) for table in STAR_TABLES},
    }
    surplus_count = summary.filter("check_name = 'surplus_rows'").first().violations
    removed_count = F.when(F.col("stage") == "clean", surplus_count).otherwise(0)
    return count_table_rows(stages, "stage").withColumn(
        "row_count", F.col("row_count") - removed_count
    )


def run_analysis_from_csv(
    warehouse: Warehouse, path: str, by_header: bool = True
) -> DataFrame:
    """Import the CSV files under `path`, rebuild the star schema and return its four KPIs."""
    with scratch_scope(warehouse.spark):
        parsed_df = read_exports(warehouse.spark, path, PADDED_LAYOUT, by_header)
        return run_analysis_from_parsed_lines(warehouse, parsed_df)


def run_analysis_from_parsed_lines(
    warehouse: Warehouse, parsed_df: DataFrame
) -> DataFrame:
    """Import the lines in `parsed_df`, rebuild the star schema and return its four KPIs."""
    return compute_kpis(rebuild(warehouse, import_parsed_lines(warehouse, parsed_df)))
