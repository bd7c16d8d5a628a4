"""Test the streaming queries across micro-batches, with restarts and mid-batch failures."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderstar.functions.text import normalize_text
from orderstar.schema import FACT_TABLE, FEED_SCHEMA
from orderstar.star.facts import flat_orders
from orderstar.star.integrity import require_valid_keys
from orderstar.star.storage import read_star, write_star
from orderstar.streaming import appends, sql
from orderstar.streaming import live_tables as live
from orderstar.streaming.feed import read_feed
from orderstar.streaming.new_orders import digest_table_name, first_copies
from orderstar.streaming.sinks import STATE_STORE_DEFAULTS
from orderstar.streaming.star_load import QUARANTINE_TABLE, keep_star_loaded
from orderstar.streaming.upserts import KeyedTable
from tests.builders import (
    Outage,
    fact,
    fail_on_call,
    feed,
    make_message,
    make_star,
    write_parquet,
)
from tests.comparison import assert_matches_sql, collect_rows, collect_sorted_rows

LIVE_TABLES = {
    live.ORDERS_TABLE: (live.keep_distinct_orders, sql.STREAM_DEDUPLICATE_ORDERS_SQL),
    live.HOURLY_QUALITY.name: (
        live.keep_hourly_quality,
        sql.STREAM_QUALITY_BY_HOUR_SQL,
    ),
    live.CITY_KPIS.name: (live.keep_city_kpis, sql.STREAM_DAILY_CITY_KPIS_SQL),
    live.LEADERBOARD_TABLE: (
        live.keep_leaderboard,
        sql.STREAM_TOP_RESTAURANTS_PER_CITY_SQL,
    ),
    live.MENU.name: (live.keep_latest_menu, sql.STREAM_LATEST_MENU_SQL),
}


@pytest.fixture
def work_off(spark, warehouse, tmp_path):
    """Write any given messages to a feed file and run a stream until all input is processed."""

    def run(start_stream, *messages) -> None:
        if messages:
            write_parquet(
                tmp_path / f"from_{messages[0][0]}.parquet", FEED_SCHEMA, messages
            )
        start_stream(
            warehouse, read_feed(spark, str(tmp_path), max_batch_bytes=1)
        ).awaitTermination()

    return run


@pytest.fixture
def run_interrupted(warehouse, awkward_dir, tmp_path, work_off):
    """Run a stream in three micro-batches, replaying the second after its output is written."""

    def run(start_stream) -> None:
        messages = pq.read_table(f"{awkward_dir}/order_feed.parquet")
        pq.write_table(messages[250:], tmp_path / "a.parquet")
        pq.write_table(messages[:100], tmp_path / "b.parquet")
        work_off(start_stream)
        # Delete the batch's commit log entry to simulate a crash between the write and the commit.
        commit_files = list(
            Path(urlparse(warehouse.location).path).glob("_checkpoints/*/commits/*1*")
        )
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        pq.write_table(messages[100:250], tmp_path / "c.parquet")
        work_off(start_stream)

    return run


@pytest.mark.parametrize("table", LIVE_TABLES)
def test_live_table_is_unaffected_by_batching_and_restarts(
    warehouse, awkward_dir, run_interrupted, table
):
    start_stream, expected_sql = LIVE_TABLES[table]
    run_interrupted(start_stream)
    stored_df = warehouse.read(table).drop("key_bucket", *appends.BATCH_COLUMNS)
    assert_matches_sql(stored_df, expected_sql, awkward_dir)


def test_star_load_is_unaffected_by_batching_and_restarts(
    warehouse, awkward_dir, run_interrupted
):
    run_interrupted(keep_star_loaded)
    star = read_star(warehouse)
    require_valid_keys(star)
    facts_df = normalize_text(flat_orders(star)).drop("order_id")
    assert_matches_sql(facts_df, sql.STREAM_STAR_LOAD_SQL, awkward_dir)


def test_failure_between_dimension_and_fact_writes_preserves_ids(warehouse, work_off):
    work_off(
        keep_star_loaded, make_message(1, dish_name="Vada"), make_message(2, city=None)
    )
    with fail_on_call(warehouse, "append", FACT_TABLE):
        with pytest.raises(StreamingQueryException, match="Outage"):
            work_off(keep_star_loaded, make_message(3), make_message(4, rating=100))
    work_off(
        keep_star_loaded,
        make_message(5, dish_name="VADA"),
        make_message(6, dish_name="vada", rating=1),
    )

    assert collect_sorted_rows(warehouse.read("dim_dish")) == [(1, "Vada"), (2, "Dosa")]
    facts_df = read_star(warehouse).facts.select("order_id", "dish_id")
    assert collect_sorted_rows(facts_df) == [(1, 1), (3, 2), (6, 1)]
    quarantined_df = warehouse.read(QUARANTINE_TABLE).select("message_id", "reason")
    assert collect_sorted_rows(quarantined_df) == [(2, "null_key"), (4, "unfit")]


def test_append_batch_completes_partial_write_and_is_idempotent(spark, warehouse):
    batch_df = spark.range(6).selectExpr("id % 3 AS value")
    appends.append_batch(warehouse, "numbers", batch_df.limit(2), 7)
    for _ in range(2):
        appends.append_batch(warehouse, "numbers", batch_df, 7)
        assert collect_sorted_rows(
            warehouse.read("numbers").select("value")
        ) == collect_sorted_rows(batch_df)


@pytest.mark.parametrize(
    ("table", "orders"),
    [
        (live.ORDERS_TABLE, "count(*)"),
        (live.CITY_KPIS.name, "sum(total_orders)"),
        (live.LEADERBOARD_TABLE, "sum(total_orders)"),
    ],
)
def test_failure_before_digest_write_does_not_double_count_orders(
    warehouse, work_off, table, orders
):
    start_stream, _ = LIVE_TABLES[table]
    work_off(start_stream, make_message(1), make_message(2))
    with fail_on_call(warehouse, "append", digest_table_name(table)):
        with pytest.raises(StreamingQueryException, match="Outage"):
            duplicates = make_message(4, rating=1), make_message(5, rating=1)
            work_off(start_stream, make_message(3, city="BENGALURU"), *duplicates)
    work_off(start_stream)
    assert collect_rows(warehouse.read(table).selectExpr(orders)) == [(2,)]
    assert warehouse.read(digest_table_name(table)).count() == 2


def test_duplicate_orders_are_partially_aggregated_before_shuffle(spark, capsys):
    message_ids_df = spark.range(10_000, numPartitions=8).withColumnRenamed(
        "id", "message_id"
    )
    deduplicated_df = first_copies(
        message_ids_df.join(feed(spark, make_message(0)).drop("message_id"))
    )
    assert collect_rows(deduplicated_df.select("message_id")) == [(0,)]
    deduplicated_df.explain()
    assert re.search(
        r"Exchange hashpartitioning.*\n.*partial_min_by", capsys.readouterr().out
    )


def test_stream_compacts_small_files(warehouse, work_off, tmp_path, monkeypatch):
    monkeypatch.setattr(appends, "BATCHES_PER_GROUP", 3)
    for k in range(4):
        messages = [make_message(k, rating=k), make_message(k + 9)]
        write_parquet(tmp_path / f"{k}.parquet", FEED_SCHEMA, messages)
    work_off(live.keep_distinct_orders)
    for table in (live.ORDERS_TABLE, digest_table_name(live.ORDERS_TABLE)):
        assert warehouse.read(table).count() == 5
        assert warehouse.read(table).select(F.input_file_name()).distinct().count() == 2


def test_stream_rejects_batch_loaded_star(spark, warehouse, work_off):
    write_star(warehouse, make_star(spark, [fact(1)]))
    with pytest.raises(ValueError, match="did not load"):
        work_off(keep_star_loaded, make_message(1))


def test_leaderboard_drops_outranked_restaurant(warehouse, work_off):
    initial_orders = (
        make_message(k, restaurant_name=name) for k, name in enumerate("abcd")
    )
    work_off(live.keep_leaderboard, *initial_orders)
    work_off(
        live.keep_leaderboard, make_message(9, restaurant_name="D", dish_name="Vada")
    )
    leaderboard_df = warehouse.read(live.LEADERBOARD_TABLE).select(
        "rn", "restaurant_name", "total_orders"
    )
    assert collect_sorted_rows(leaderboard_df) == [
        (1, "d", 2),
        (2, "a", 1),
        (3, "b", 1),
    ]


def test_menu_ignores_late_and_future_dated_orders(warehouse, work_off):
    work_off(
        live.keep_latest_menu,
        make_message(1, order_date="2025-02-01", price_inr=120, rating=None),
    )
    work_off(
        live.keep_latest_menu, make_message(2), make_message(3, order_date="2025-03-02")
    )
    menu_df = live.MENU.read(warehouse).select("message_id", "price_inr", "rating")
    assert collect_rows(menu_df) == [(1, 120, None)]


def test_single_menu_upsert_rewrites_only_one_file(spark, warehouse, work_off):
    work_off(
        live.keep_latest_menu,
        *(make_message(k, dish_name=f"dish {k}") for k in range(35)),
    )
    files_before = set(warehouse.read(live.MENU.name).inputFiles())
    work_off(live.keep_latest_menu, make_message(40, dish_name="dish 1", price_inr=120))

    catalog_df = warehouse.read(live.MENU.name)
    for menu_df in (
        catalog_df,
        spark.read.parquet(f"{warehouse.location}/{live.MENU.name}"),
    ):
        assert dict(collect_rows(menu_df.groupBy("price_inr").count())) == {
            100: 34,
            120: 1,
        }
    assert (
        len(files_before) > 10 and len(files_before - set(catalog_df.inputFiles())) == 1
    )


def test_upsert_recovers_from_failed_bucket_overwrite_without_data_loss(
    spark, warehouse
):
    table = KeyedTable("counts", ["id"], buckets=2)
    batches = [spark.range(size).withColumn("n", F.lit(size)) for size in (6, 2)]
    table.upsert(warehouse, batches[0])
    with fail_on_call(warehouse, "overwrite_partitions"), pytest.raises(Outage):
        table.upsert(warehouse, batches[1])
    # Simulate the worst case: Spark deleted a bucket but failed before writing its replacement.
    lost_bucket = warehouse.read("counts").filter("id = 0").first().key_bucket
    spark.sql(
        f"ALTER TABLE {warehouse.qualified('counts')} DROP PARTITION (key_bucket = {lost_bucket})"
    )
    table.upsert(warehouse, batches[1])
    assert collect_sorted_rows(table.read(warehouse)) == [
        (0, 2),
        (1, 2),
        *((k, 6) for k in range(2, 6)),
    ]


def test_stream_with_trigger_interval_keeps_running(spark, warehouse, tmp_path):
    query = live.keep_distinct_orders(
        warehouse, read_feed(spark, str(tmp_path)), "1 second"
    )
    try:
        for k in (1, 2):
            write_parquet(tmp_path / "_draft", FEED_SCHEMA, [make_message(k, rating=k)])
            (tmp_path / "_draft").rename(tmp_path / f"{k}.parquet")
            query.processAllAvailable()
            assert warehouse.read(live.ORDERS_TABLE).count() == k
    finally:
        query.stop()
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)
