"""Tests for compacting a partitioned table, including recovery from a failure at each step."""

from collections import Counter

import pytest

from orderstar.sources import compaction
from orderstar.sources.compaction import CompactionError, compact
from tests.builders import Outage, fail_on_call
from tests.comparison import collect_sorted_rows

TABLE = "loads"


@pytest.fixture
def loaded(spark, warehouse):
    """Create a table with six files each in partitions 1 (240 rows) and null (24), and one in partition 2."""
    warehouse.create(TABLE, "value bigint, month int", ["month"])
    fragmented_df = spark.range(264, numPartitions=6).selectExpr(
        "id DIV 2 AS value", "if(id % 11 = 0, NULL, 1) AS month"
    )
    warehouse.append(TABLE, fragmented_df)
    warehouse.append(TABLE, spark.sql("SELECT 5L AS value, 2 AS month"))
    return warehouse


def count_rows_per_file(warehouse) -> Counter:
    return Counter(
        collect_sorted_rows(
            warehouse.read(TABLE).selectExpr("month", "input_file_name()")
        )
    )


def test_rewrites_only_fragmented_partitions(spark, loaded):
    expected_rows = collect_sorted_rows(loaded.read(TABLE))
    counts_before = count_rows_per_file(loaded)
    null_stats, large_stats, single_file_stats = collect_sorted_rows(
        compact(loaded, TABLE, rows_per_file=100)
    )
    assert (null_stats, single_file_stats) == (
        (None, 6, 1),
        (2, 1, 1),
    ) and large_stats == (1, 6, 6)

    assert collect_sorted_rows(compact(loaded, TABLE, rows_per_file=200))[1][2] in (
        2,
        3,
        4,
    )
    counts_after = count_rows_per_file(loaded)
    assert max(counts_after.values()) <= 200 and [
        month for month, _ in counts_before & counts_after
    ] == [2]
    assert collect_sorted_rows(loaded.read(TABLE)) == expected_rows

    compact(loaded, TABLE, rows_per_file=200)
    assert count_rows_per_file(loaded) == counts_after
    assert [table.name for table in spark.catalog.listTables(loaded.name)] == [TABLE]


@pytest.mark.parametrize("step", ["publish", "overwrite_partitions", "drop"])
def test_failure_does_not_lose_or_duplicate_rows(spark, loaded, step):
    expected_rows = collect_sorted_rows(loaded.read(TABLE))
    with fail_on_call(loaded, step), pytest.raises(Outage):
        compact(loaded, TABLE)
    assert collect_sorted_rows(loaded.read(TABLE)) == expected_rows
    compact(loaded, TABLE)
    assert (
        collect_sorted_rows(loaded.read(TABLE)) == expected_rows
        and len(count_rows_per_file(loaded)) == 3
    )
    assert [table.name for table in spark.catalog.listTables(loaded.name)] == [TABLE]


def test_retry_restores_partition_lost_in_overwrite_and_keeps_later_appends(
    spark, loaded
):
    late_df = spark.sql("SELECT 999L AS value, 1 AS month")
    expected_rows = collect_sorted_rows(loaded.read(TABLE).union(late_df))
    with fail_on_call(loaded, "overwrite_partitions"), pytest.raises(Outage):
        compact(loaded, TABLE)
    spark.sql(f"ALTER TABLE {loaded.qualified(TABLE)} DROP PARTITION (month = 1)")
    loaded.append(TABLE, late_df)
    compact(loaded, TABLE)
    assert collect_sorted_rows(loaded.read(TABLE)) == expected_rows


def test_corrupt_compacted_copy_leaves_table_unchanged(loaded, monkeypatch):
    counts_before = count_rows_per_file(loaded)
    monkeypatch.setattr(
        compaction, "_in_files", lambda df, *_: df.replace(7, 8, "value")
    )
    with pytest.raises(CompactionError):
        compact(loaded, TABLE)
    assert count_rows_per_file(loaded) == counts_before
