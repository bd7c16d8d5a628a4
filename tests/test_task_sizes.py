"""Test that row numbering scales to larger tables by increasing task count, not task size."""

from contextlib import ExitStack

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderstar.operators import partitioning
from orderstar.operators.numbering import add_sequential_ids, with_running_total
from orderstar.schema import ORDER_SCHEMA
from orderstar.sources.datasets import raw_orders
from orderstar.star.queries import assign_surrogate_keys
from tests.builders import Outage, make_dataframe, order, settings
from tests.comparison import collect_sorted_rows

ORDER_COUNT = 2000
SINGLE_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.files.openCostInBytes": "128m",
    "spark.sql.shuffle.partitions": "1",
}


@pytest.fixture(scope="module")
def bulky_dir(spark, tmp_path_factory):
    """Write 40 MB of orders, each appearing twice and padded with a long synthetic dish name."""
    orders_df = make_dataframe(
        spark, ORDER_SCHEMA, [order(rating_count=-k) for k in range(ORDER_COUNT)] * 2
    )
    arrow_table = orders_df.withColumn("dish_name", F.lit("x" * 10_000)).toArrow()
    path = tmp_path_factory.mktemp("bulky") / "raw_orders.parquet"
    pq.write_table(
        arrow_table, path, row_group_size=100, compression="none", use_dictionary=False
    )
    return str(path.parent)


@pytest.fixture(autouse=True)
def sized_for_one_task(spark, as_if_large):
    with settings(spark, SINGLE_TASK_CONF):
        yield


def get_task_size_conf(spark) -> dict[str, str]:
    return {key: spark.conf.get(key) for key in SINGLE_TASK_CONF}


def test_surrogate_key_sort_scales_task_count_with_table_size(spark, bulky_dir):
    keyed_df = assign_surrogate_keys(spark, bulky_dir)
    expected = [(k, k - ORDER_COUNT) for k in range(1, ORDER_COUNT + 1)]
    assert collect_sorted_rows(keyed_df.select("order_id", "rating_count")) == expected
    assert len(keyed_df.inputFiles()) == 3
    assert get_task_size_conf(spark) == SINGLE_TASK_CONF


def test_sequential_ids_scale_task_count_of_upstream_scan_and_distinct(
    spark, bulky_dir
):
    scanned_df = raw_orders(spark, bulky_dir).withColumn(
        "scan_task", F.spark_partition_id()
    )
    numbered_df = add_sequential_ids(
        scanned_df.distinct().withColumn("merge_task", F.spark_partition_id()), "n"
    )
    task_counts_df = numbered_df.agg(
        F.count_distinct("scan_task"), F.count_distinct("merge_task")
    )
    assert collect_sorted_rows(task_counts_df) == [(3, 3)]


def test_running_total_scales_task_count_with_table_size(spark, bulky_dir):
    totals_df = with_running_total(
        raw_orders(spark, bulky_dir), "rating_count", ["rating_count"]
    )
    assert len(totals_df.inputFiles()) == 3


def test_bounded_tasks_preserves_finer_grained_session_conf(spark, bulky_dir):
    small_task_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.shuffle.partitions": "50",
    }
    with settings(spark, small_task_conf), partitioning.bounded_tasks(
        raw_orders(spark, bulky_dir)
    ):
        assert get_task_size_conf(spark) == SINGLE_TASK_CONF | small_task_conf


def test_size_estimate_counts_each_table_once_and_ignores_unknown_sizes(
    spark, bulky_dir
):
    orders_df = raw_orders(spark, bulky_dir)
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), ORDER_SCHEMA)
    with partitioning.bounded_tasks(
        orders_df.union(unknown_size_df).join(orders_df, "city")
    ):
        assert partitioning.get_shuffle_partitions(orders_df) == 3


def test_conf_is_restored_when_last_overlapping_context_exits_or_fails(
    spark, bulky_dir
):
    orders_df = raw_orders(spark, bulky_dir)
    with pytest.raises(Outage), ExitStack() as outer_stack:
        outer_stack.enter_context(partitioning.bounded_tasks(orders_df))
        with partitioning.bounded_tasks(orders_df):
            outer_stack.close()
            assert partitioning.get_shuffle_partitions(orders_df) == 3
            raise Outage
    assert get_task_size_conf(spark) == SINGLE_TASK_CONF
