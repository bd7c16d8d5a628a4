"""Tests for the tables written by batch jobs, including failure recovery and idempotency."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderstar.plans import increments, intake, publishing, repair, revenue_report
from orderstar.plans import rebuild as rebuilding
from orderstar.plans.full_analysis import analyse
from orderstar.reports import sql as report_sql
from orderstar.reports.pack import REPORTS
from orderstar.schema import DISH, FACT_SCHEMA, FACT_TABLE, RAW_TABLE, STAR_TABLES
from orderstar.sources.datasets import read_stored_star
from orderstar.star.facts import build_facts, flat_orders
from orderstar.star.integrity import (
    KeyViolationError,
    get_primary_key_stats,
    require_valid_keys,
)
from orderstar.star.storage import extend_dimension, read_star, write_star
from tests.builders import (
    Outage,
    make_date_member,
    fact,
    fail_on_call,
    feed,
    make_dataframe,
    make_message,
    order,
    orders,
    settings,
    make_star,
)
from tests.comparison import assert_matches_sql, collect_rows, collect_sorted_rows


def snapshot_tables(warehouse, *tables: str) -> dict:
    return {table: collect_sorted_rows(warehouse.read(table)) for table in tables}


@pytest.fixture
def raw(spark):
    return orders(
        spark,
        order(price_inr="10.001"),
        order(price_inr="10.001", dish_name="dosa "),
        order(price_inr="10.004", category=" "),
        order(dish_name="Unfit Vada", rating=100),
        order(dish_name="Undated Idli", order_date=None),
    )


@pytest.fixture
def stocked(spark, warehouse):
    """Return a warehouse seeded with one valid fact and one with an orphaned dish_id."""
    write_star(warehouse, make_star(spark, [fact(1), fact(7, dish_id=2)]))
    return warehouse


def test_validation_records_invalid_rows_without_removing_them(warehouse, raw):
    intake.validate(warehouse, warehouse.replace(RAW_TABLE, raw))
    assert collect_rows(warehouse.read(intake.BLANK_ROWS_TABLE).select("category")) == [
        (" ",)
    ]
    duplicates_df = warehouse.read(intake.DUPLICATES_TABLE).select(
        "dish_name", "duplicate_count"
    )
    assert collect_rows(duplicates_df) == [("Dosa", 2)]
    assert collect_sorted_rows(warehouse.read(RAW_TABLE)) == collect_sorted_rows(raw)


def test_cleaning_failure_does_not_lose_orders(warehouse, raw):
    warehouse.replace(RAW_TABLE, raw)
    with fail_on_call(warehouse, "_rename", number=2), pytest.raises(Outage):
        intake.clean_raw_table(warehouse)
    assert collect_sorted_rows(warehouse.read(RAW_TABLE)) == collect_sorted_rows(raw)
    assert intake.clean_raw_table(warehouse).count() == 4


def test_rebuild_quarantines_rejects_and_excludes_oversize_orders_from_dimensions(
    warehouse, raw
):
    star = rebuilding.rebuild(warehouse, raw)
    quarantined_df = warehouse.read(rebuilding.QUARANTINE_TABLE).select(
        "dish_name", "reason"
    )
    assert collect_sorted_rows(quarantined_df) == [
        ("Undated Idli", "null_key"),
        ("Unfit Vada", "unfit"),
    ]
    assert collect_sorted_rows(star.members(DISH)) == [(1, "Dosa"), (2, "Undated Idli")]
    assert collect_sorted_rows(star.facts.select("order_id", "price_inr")) == [
        (1, 10),
        (2, 10),
    ]


def test_rebuild_keeps_existing_star_if_fact_staging_fails(stocked, raw):
    snapshot = snapshot_tables(stocked, *STAR_TABLES)
    with fail_on_call(stocked, "stage", FACT_TABLE), pytest.raises(Outage):
        rebuilding.rebuild(stocked, raw)
    assert snapshot_tables(stocked, *STAR_TABLES) == snapshot
    assert collect_sorted_rows(
        rebuilding.rebuild(stocked, raw).facts.select("order_id")
    ) == [(1,), (2,)]


def test_rebuild_retry_recovers_from_publish_failure(spark, stocked, raw):
    stored_raw_df = stocked.replace(RAW_TABLE, raw)
    with fail_on_call(stocked, "publish", "dim_category"), pytest.raises(Outage):
        rebuilding.rebuild(stocked, stored_raw_df)
    assert not stocked.has(FACT_TABLE)

    expected_counts = {"dim_category": 2, "dim_dish": 2, FACT_TABLE: 2}
    assert collect_sorted_rows(
        get_primary_key_stats(rebuilding.rebuild(stocked, stored_raw_df))
    ) == [
        (table, *[expected_counts.get(table, 1)] * 3) for table in sorted(STAR_TABLES)
    ]
    tables = {table.name for table in spark.catalog.listTables(stocked.name)}
    assert tables == {RAW_TABLE, rebuilding.QUARANTINE_TABLE, *STAR_TABLES}
    assert stocked.read(RAW_TABLE).count() == 5


def test_rebuild_does_not_publish_star_with_key_violations(stocked, raw, monkeypatch):
    def build_orphaned_facts(df, star):
        return build_facts(df, star).withColumn("dish_id", F.col("dish_id") + 100)

    snapshot = snapshot_tables(stocked, *STAR_TABLES)
    monkeypatch.setattr(rebuilding, "build_facts", build_orphaned_facts)
    with pytest.raises(
        KeyViolationError, match="2 rows break the foreign key fact_orders.dish_id"
    ):
        rebuilding.rebuild(stocked, raw)
    assert snapshot_tables(stocked, *STAR_TABLES) == snapshot


def test_merge_feed_is_idempotent_after_failure(spark, stocked):
    messages_df = feed(
        spark,
        make_message(1, city="BENGALURU ", price_inr="100.004"),
        make_message(2, dish_name="Vada"),
        make_message(3, dish_name="vada", price_inr="99.999"),
        make_message(4, dish_name="Vada", order_date="2020-02-02"),
        make_message(5, dish_name="Unfit", rating=100),
        make_message(6, dish_name="Homeless", city=None),
    )
    with fail_on_call(stocked, "append", FACT_TABLE), pytest.raises(Outage):
        increments.merge_feed(stocked, messages_df)

    inserted_df = flat_orders(increments.merge_feed(stocked, messages_df))
    assert collect_sorted_rows(inserted_df.select("order_id", "dish_name")) == [
        (8, "Vada"),
        (9, "Vada"),
    ]
    # Surrogate key 2 is skipped because an existing orphaned fact references it.
    assert collect_sorted_rows(stocked.read("dim_dish")) == [(1, "Dosa"), (3, "Vada")]
    quarantined_df = stocked.read(increments.QUARANTINED_MESSAGES_TABLE).select(
        "message_id", "reason"
    )
    assert collect_sorted_rows(quarantined_df) == [(5, "unfit"), (6, "null_key")]

    tables = (*STAR_TABLES, increments.QUARANTINED_MESSAGES_TABLE)
    snapshot = snapshot_tables(stocked, *tables)
    assert increments.merge_feed(stocked, messages_df).facts.count() == 0
    assert snapshot_tables(stocked, *tables) == snapshot
    assert snapshot[FACT_TABLE][:2] == [fact(1), fact(7, dish_id=2)]


def test_extend_dimension_is_idempotent(spark, stocked):
    names = ["DOSA", "vada", "Vada ", "Vada", " ", None, "x" * 201]
    incoming_df = orders(spark, *(order(dish_name=name) for name in names))
    for _ in range(2):
        extend_dimension(stocked, DISH, incoming_df)
        assert collect_sorted_rows(stocked.read(DISH.table)) == [
            (1, "Dosa"),
            (2, ""),
            (3, "Vada"),
        ]


def test_batch_retry_inserts_only_missing_facts(spark, stocked):
    accepted = [fact(2), fact(3, dish_id=None)]
    rejected = [fact(None), fact(1), fact(4), fact(4, rating=1), fact(5, date_id=9)]
    staged_df = make_dataframe(spark, FACT_SCHEMA, (accepted + rejected) * 2)
    with fail_on_call(stocked, "append", FACT_TABLE), pytest.raises(Outage):
        increments.insert_facts(stocked, staged_df, "march")
    stocked.append(FACT_TABLE, make_dataframe(spark, FACT_SCHEMA, accepted[:1]))

    for _ in range(2):
        assert increments.insert_facts(stocked, staged_df, "march").count() == 7
        assert collect_sorted_rows(stocked.read(FACT_TABLE)) == [
            fact(1),
            *accepted,
            fact(7, dish_id=2),
        ]
        quarantined_df = stocked.read(increments.QUARANTINED_FACTS_TABLE).select(
            "order_id", "status"
        )
        assert collect_sorted_rows(quarantined_df) == [
            (None, "null_key"),
            (1, "existing_key"),
            (4, "repeated_key"),
            (4, "repeated_key"),
            (5, "missing_parent"),
        ]
    with pytest.raises(ValueError, match="already applied with other rows"):
        increments.insert_facts(
            stocked, make_dataframe(spark, FACT_SCHEMA, [fact(9)]), "march"
        )


def test_revenue_report_counts_late_arriving_facts_once(spark, warehouse):
    date_members = [
        make_date_member(month, date(2025, month, 1)) for month in (1, 2, 3)
    ]
    star = make_star(spark, [fact(1), fact(2, date_id=3)], dim_date=date_members)
    january_fact = fact(3, price_inr="0.5")
    february_fact = fact(4, date_id=2, price_inr=None)
    initial_rows = collect_sorted_rows(
        revenue_report.store_revenue_report(warehouse, star)
    )
    assert initial_rows == [(2025, 1, 0, 100, 100), (2025, 3, 0, 100, 200)]

    for batch in ([january_fact], [january_fact], [january_fact, february_fact]):
        staged_df = make_dataframe(spark, FACT_SCHEMA, batch)
        report_df = revenue_report.refresh_revenue_report(warehouse, star, staged_df)
    assert collect_sorted_rows(report_df) == [
        (2025, 1, 1, Decimal("100.5"), Decimal("100.5")),
        (2025, 2, 1, None, Decimal("100.5")),
        (2025, 3, 0, 100, Decimal("200.5")),
    ]
    revenue_report.store_revenue_report(warehouse, star)
    report_df = revenue_report.refresh_revenue_report(
        warehouse, star, staged_df.limit(0)
    )
    assert collect_sorted_rows(report_df) == initial_rows


def test_revenue_report_refresh_includes_already_inserted_facts(spark, stocked):
    before_report_df, after_report_df = (
        make_dataframe(spark, FACT_SCHEMA, [fact(order_id)]) for order_id in (2, 3)
    )
    increments.insert_facts(stocked, before_report_df, "before the report")
    revenue_report.store_revenue_report(stocked, read_star(stocked))
    increments.insert_facts(stocked, after_report_df, "after the report")
    for _ in range(2):
        report_df = revenue_report.refresh_revenue_report(
            stocked, read_star(stocked), after_report_df
        )
        assert collect_rows(report_df) == [(2025, 1, 1, 400, 400)]


def test_stage_counts_detect_dropped_order(warehouse, raw, monkeypatch):
    monkeypatch.setattr(
        rebuilding, "build_facts", lambda *args: build_facts(*args).limit(1)
    )
    counts = dict(collect_rows(analyse(warehouse, raw)))
    assert (
        counts["clean"]
        == 4
        == counts["unfit"] + counts["rejected"] + counts[FACT_TABLE] + 1
    )


def test_failed_repair_leaves_valid_keys_and_completes_on_retry(spark, warehouse):
    restaurants = list(enumerate(["Udupi", "UDUPI ", " Udupi", None, None, ""], 1))
    facts = [fact(i, restaurant_id=i) for i in range(1, 8)] + [
        fact(8, dish_id=None, date_id=9)
    ]
    write_star(warehouse, make_star(spark, facts, dim_restaurant=restaurants))
    with fail_on_call(warehouse, "publish", "dim_restaurant"), pytest.raises(Outage):
        repair.repair_keys(warehouse)
    require_valid_keys(read_star(warehouse))

    star = repair.repair_keys(warehouse)
    assert collect_sorted_rows(star.table("dim_restaurant")) == [
        restaurants[i] for i in (0, 2, 3, 5)
    ]
    assert collect_sorted_rows(warehouse.read(repair.REPAIR_LOG_TABLE)) == [
        (2, "restaurant_id", 2, 1),
        (5, "restaurant_id", 5, 4),
        (7, "restaurant_id", 7, None),
        (8, "date_id", 9, None),
    ]
    snapshot = snapshot_tables(warehouse, *STAR_TABLES, repair.REPAIR_LOG_TABLE)
    repair.repair_keys(warehouse)
    assert snapshot_tables(warehouse, *snapshot) == snapshot


def test_export_writes_one_file_per_small_partition_and_splits_skewed_partition(
    spark, warehouse
):
    date_members = [
        make_date_member(month, date(2025, month, 1)) for month in range(1, 7)
    ]
    base_star = make_star(spark, [fact(0)], dim_date=date_members)
    keys_df = spark.range(60_000, numPartitions=32).selectExpr(
        "id AS order_id", "if(id % 200 < 5, id % 200 + 2, 1) AS date_id"
    )
    star = base_star.with_tables(
        fact_orders=keys_df.join(base_star.facts.drop(*keys_df.columns))
    )
    shuffle_conf = {"spark.sql.shuffle.partitions": "32"}
    with settings(
        spark,
        shuffle_conf | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"},
    ):
        exported_df = publishing.export_orders(warehouse, star)
    file_counts = Counter(path.split("/")[-2] for path in exported_df.inputFiles())
    skewed_file_count = file_counts.pop("order_month=01")
    # One small month hashes to the same shuffle partition as the skewed month, so it is split too.
    assert 1 < skewed_file_count <= 8 and sorted(file_counts.values()) == [
        1,
        1,
        1,
        1,
        skewed_file_count,
    ]


def test_export_partitions_by_month_and_overwrites_previous_export(spark, warehouse):
    date_members = [
        make_date_member(1, date(2025, 1, 1)),
        make_date_member(2, date(2024, 12, 31)),
    ]
    publishing.export_orders(
        warehouse, make_star(spark, [fact(1)], dim_date=date_members)
    )
    star = make_star(
        spark, [fact(2, date_id=2), fact(3, date_id=None)], dim_date=date_members
    )
    exported_df = publishing.export_orders(warehouse, star)
    assert collect_sorted_rows(exported_df.select("order_id")) == [(2,), (3,)]
    files = spark.read.parquet(
        f"{warehouse.location}/{publishing.EXPORT_TABLE}"
    ).inputFiles()
    assert {tuple(path.split("/")[-3:-1]) for path in files} == {
        ("order_year=2024", "order_month=12"),
        ("order_year=undated", "order_month=undated"),
    }


def test_reports_from_shared_aggregates_match_reference_sql(spark, warehouse, data_dir):
    publishing.publish_reports(warehouse, read_stored_star(spark, data_dir))
    for name in REPORTS:
        reference_sql = getattr(report_sql, f"{name.upper()}_SQL")
        assert_matches_sql(warehouse.read(name), reference_sql, data_dir)


def test_reports_are_published_only_after_all_are_staged(spark, stocked):
    publishing.publish_reports(stocked, read_star(stocked))
    updated_star = make_star(spark, [fact(1)])
    with fail_on_call(stocked, "stage", "top_dishes"), pytest.raises(Outage):
        publishing.publish_reports(stocked, updated_star)
    assert collect_rows(stocked.read("total_orders")) == [(2,)]
    publishing.publish_reports(stocked, updated_star)
    assert collect_rows(stocked.read("total_orders")) == [(1,)]
