"""Run order warehouse jobs from the command line."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from orderstar.plans.full_analysis import analyse
from orderstar.plans.increments import insert_facts, merge_feed
from orderstar.plans.intake import clean_raw_table, import_exports, validate
from orderstar.plans.publishing import (
    EXPORT_TABLE,
    export_orders,
    publish_reports,
    count_table_rows,
)
from orderstar.plans.rebuild import rebuild
from orderstar.plans.repair import REPAIR_LOG_TABLE, repair_keys
from orderstar.reports.pack import REPORTS
from orderstar.schema import (
    FACT_SCHEMA,
    FACT_TABLE,
    FEED_SCHEMA,
    RAW_TABLE,
    STAR_TABLES,
)
from orderstar.session import get_local_session, get_spark_submit_session
from orderstar.sources.compaction import compact
from orderstar.sources.exports import read_orders
from orderstar.sources.warehouse import Warehouse
from orderstar.star.storage import read_star
from orderstar.streaming import live_tables
from orderstar.streaming.feed import read_feed
from orderstar.streaming.star_load import keep_star_loaded

STREAMS = {
    "orders": live_tables.keep_distinct_orders,
    "quality": live_tables.keep_hourly_quality,
    "city-kpis": live_tables.keep_city_kpis,
    "leaderboard": live_tables.keep_leaderboard,
    "menu": live_tables.keep_latest_menu,
    "star": keep_star_loaded,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its summary, if any."""
    args = _build_parser().parse_args(argv)
    spark = get_local_session() if args.local else get_spark_submit_session()
    summary = args.run(Warehouse(spark, args.warehouse, args.location), args)
    if summary is not None:
        summary.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="orderstar", description=__doc__)
    parser.add_argument(
        "--warehouse", default="orders", help="database name (default: orders)"
    )
    parser.add_argument("--location", help="path or URI of the database's folder")
    parser.add_argument("--local", action="store_true", help="run on this machine")
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print (default: 50)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    import_parser = add_command("import", _import)
    import_parser.add_argument("path", help="folder of order files")
    import_parser.add_argument(
        "--format", default="csv", choices=["csv", "parquet", "orc"]
    )
    import_parser.add_argument(
        "--by-position",
        action="store_true",
        help="trust the order of CSV fields, not the headers",
    )
    add_command("validate", _validate)
    add_command("clean", _clean)
    add_command("rebuild", _rebuild)
    add_command("publish", _publish)
    add_command("analyse", _analyse)
    add_command("report", _report).add_argument("name", choices=REPORTS)
    add_command("export", _export)
    add_command("merge", _merge).add_argument(
        "path", help="Parquet files of order messages"
    )
    insert_parser = add_command("insert", _insert)
    insert_parser.add_argument("path", help="Parquet files of fact rows")
    insert_parser.add_argument("--batch", required=True, help="name of this delivery")
    add_command("repair", _repair)
    add_command("compact", _compact).add_argument(
        "table", help="a table with one partition column"
    )
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "path", help="folder in which Parquet files of order messages appear"
    )
    stream_parser.add_argument(
        "--interval", help='keep running, with a batch every e.g. "1 minute"'
    )
    return parser


def _import(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Overwrite the raw order table with orders from the input files."""
    if args.format == "csv":
        raw = import_exports(warehouse, args.path, by_header=not args.by_position)
    else:
        raw = warehouse.replace(
            RAW_TABLE, read_orders(warehouse.spark, args.path, args.format)
        )
    return count_table_rows({RAW_TABLE: raw}, "table")


def _validate(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Count nulls, blanks and duplicates in the raw table."""
    return validate(warehouse, warehouse.read(RAW_TABLE))


def _clean(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Normalize spellings and remove duplicates in the raw table."""
    return count_table_rows({RAW_TABLE: clean_raw_table(warehouse)}, "table")


def _rebuild(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild the star schema from the raw table."""
    star = rebuild(warehouse, warehouse.read(RAW_TABLE))
    return count_table_rows(
        {table: star.table(table) for table in STAR_TABLES}, "table"
    )


def _publish(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Write all standard reports to tables."""
    return publish_reports(warehouse, read_star(warehouse))


def _analyse(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Validate, rebuild and publish in one run."""
    return analyse(warehouse, warehouse.read(RAW_TABLE))


def _report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Print one standard report."""
    return REPORTS[args.name](read_star(warehouse))


def _export(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Export the star schema as denormalized orders, partitioned by month."""
    return count_table_rows(
        {EXPORT_TABLE: export_orders(warehouse, read_star(warehouse))}, "table"
    )


def _merge(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Incrementally load new orders into the star schema."""
    added = merge_feed(
        warehouse, warehouse.spark.read.schema(FEED_SCHEMA).parquet(args.path)
    )
    return count_table_rows({FACT_TABLE: added.facts}, "added_to")


def _insert(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Insert staged fact rows, enforcing the star schema's key constraints."""
    staged = warehouse.spark.read.schema(FACT_SCHEMA).parquet(args.path)
    return insert_facts(warehouse, staged, args.batch).groupBy("status").count()


def _repair(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Merge duplicate dimension members and set orphaned foreign keys to null."""
    repair_keys(warehouse)
    return warehouse.read(REPAIR_LOG_TABLE).groupBy("column_name").count()


def _compact(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compact the small files of a partitioned table."""
    return compact(warehouse, args.table)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming query that updates a live table from the order feed."""
    feed = read_feed(warehouse.spark, args.path)
    STREAMS[args.name](warehouse, feed, args.interval).awaitTermination()
