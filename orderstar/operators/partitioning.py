"""Partition sizing for stages where Spark's default metric, input bytes, misestimates the work."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from orderstar.session import setting

# Rows take 10-20x more space in a hash table or sort buffer than in Parquet.
STORED_BYTES_PER_TASK = 16 * 2**20
# A shuffle has one block per map/reduce task pair, so higher counts must be set on the session.
MAX_TASKS = 10_000

_resize_lock = Lock()
_active_scope_counts: Counter[SparkSession] = Counter()
_conf_overrides: defaultdict[SparkSession, ExitStack] = defaultdict(ExitStack)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_hash(rows: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition `rows` across all shuffle partitions, for expensive steps on small inputs."""
    return rows.repartition(get_shuffle_partitions(rows), *(columns or rows.columns))


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance after a selective filter to avoid writing one small file per input split."""
    return rows.hint("rebalance")


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily scale the task count with the input size of `rows` to bound the size of a task.

    Applies to scans and shuffles, unless the session already uses smaller partitions. Contexts may
    overlap across threads: the finest partitioning stays in effect until the last one exits.
    """
    spark = rows.sparkSession
    input_bytes = _estimate_input_bytes(rows)
    bytes_per_task = max(STORED_BYTES_PER_TASK, ceil(input_bytes / MAX_TASKS))
    try:
        with _resize_lock:
            _active_scope_counts[spark] += 1
            split_bytes = min(bytes_per_task, spark._jconf.filesMaxPartitionBytes())
            num_partitions = max(
                ceil(input_bytes / bytes_per_task), get_shuffle_partitions(rows)
            )
            apply_override = _conf_overrides[spark].enter_context
            apply_override(
                setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes))
            )
            apply_override(
                setting(spark, "spark.sql.shuffle.partitions", str(num_partitions))
            )
        yield
    finally:
        with _resize_lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                _conf_overrides.pop(spark, ExitStack()).close()


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the distinct source tables of `rows`, skipping unknown sizes."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = {
        leaf.semanticHash(): leaf.stats().sizeInBytes()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    }
    unknown_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return sum(size for size in sizes.values() if size != unknown_size)
