"""Small-file compaction for partitioned tables that receive frequent appends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderstar.operators.joins import join_null_safe
from orderstar.operators.partitioning import repartition_by_hash
from orderstar.session import setting
from orderstar.sources.scratch import materialize
from orderstar.sources.warehouse import Warehouse

ROWS_PER_FILE = 1_000_000


class CompactionError(Exception):
    """Raised when the compacted files do not contain the same rows as the originals."""


def compact(
    warehouse: Warehouse, table: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact `table` and return each partition's file count before and after.

    A partition is rewritten if it has more than twice the files it needs, or any file with more
    than `rows_per_file` rows. The table must have one partition column and no concurrent writers.

    The new files are staged in `<table>_compacted` and validated against the originals. The
    staging table is kept until the partitions have been overwritten from it, so rerunning the job
    recovers from a failure at any point, even if rows were appended in between.
    """
    partition_columns = warehouse.partition_columns(table)
    if len(partition_columns) != 1:
        raise ValueError(
            f"{warehouse.qualified(table)} is not partitioned by exactly one column"
        )
    [column], staging_table = partition_columns, f"{table}_compacted"
    if warehouse.has(staging_table):
        _restore_missing_rows(warehouse, table, staging_table, column)

    rows = warehouse.read(table)
    stats_before_df = materialize(_get_partition_file_stats(rows, column))
    min_files = F.ceil(F.col("rows") / rows_per_file)
    to_compact_df = stats_before_df.filter(
        (F.col("largest") > rows_per_file) | (F.col("files") > 2 * min_files)
    )
    if partition_values := get_partition_values(to_compact_df, column):
        original_df = filter_partitions(rows, column, partition_values)
        staged_df = warehouse.stage(
            staging_table,
            _in_files(original_df, column, to_compact_df, rows_per_file),
            partition_columns,
        )
        if _compute_partition_checksums(
            staged_df, column
        ) != _compute_partition_checksums(original_df, column):
            raise CompactionError(
                f"the compacted copy of {warehouse.qualified(table)} differs"
            )
        warehouse.publish(staging_table)
        validated_df = _in_files(
            warehouse.read(staging_table), column, to_compact_df, rows_per_file
        )
        with setting(
            warehouse.spark, "spark.sql.files.maxRecordsPerFile", str(rows_per_file)
        ):
            warehouse.overwrite_partitions(table, validated_df, partition_columns)
        warehouse.drop(staging_table)

    stats_after_df = _get_partition_file_stats(
        warehouse.read(table), column
    ).selectExpr(column, "files AS files_after")
    return join_null_safe(
        stats_before_df.selectExpr(column, "files AS files_before"),
        stats_after_df,
        partition_columns,
    )


def filter_partitions(rows: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return the `rows` whose partition `column` is in `values`, which may include null."""
    return rows.filter(
        F.col(column).isin(*values) | (F.isnull(column) & F.lit(None in values))
    )


def get_partition_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition `column`, assumed to have low cardinality."""
    return [value for (value,) in rows.select(column).distinct().collect()]


def _get_partition_file_stats(rows: DataFrame, column: str) -> DataFrame:
    file_row_counts_df = rows.groupBy(column, F.col("_metadata.file_path")).count()
    return file_row_counts_df.groupBy(column).agg(
        F.count("*").alias("files"),
        F.sum("count").alias("rows"),
        F.max("count").alias("largest"),
    )


def _in_files(
    rows: DataFrame, column: str, stats_df: DataFrame, rows_per_file: int
) -> DataFrame:
    """Repartition each table partition into one hash bucket per file, with headroom for skew."""
    row_count = F.col("rows")
    num_files = F.when(
        row_count > rows_per_file, F.ceil(row_count / (0.9 * rows_per_file))
    ).otherwise(1)
    # Safe to broadcast: one row per partition is less than the catalog already holds in memory.
    joined_df = join_null_safe(
        rows, F.broadcast(stats_df.select(column, num_files.alias("_n"))), [column]
    )
    bucketed_df = joined_df.withColumn("_file", F.pmod(F.xxhash64(*rows.columns), "_n"))
    return repartition_by_hash(bucketed_df, column, "_file").select(rows.columns)


def _compute_partition_checksums(rows: DataFrame, column: str) -> set[Row]:
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(38,0)"
    )
    return set(rows.groupBy(column).agg(F.count("*"), F.sum(row_hash)).collect())


def _restore_missing_rows(
    warehouse: Warehouse, table: str, staging_table: str, column: str
) -> None:
    """Restore rows missing from `table` using `staging_table`, then drop the staging table.

    Spark deletes a partition before moving new files in, so an interrupted overwrite can lose rows.
    """
    staged_df = warehouse.read(staging_table)
    existing_df = filter_partitions(
        warehouse.read(table), column, get_partition_values(staged_df, column)
    )
    missing_df = staged_df.exceptAll(existing_df)
    if not missing_df.isEmpty():
        warehouse.append(table, missing_df)
    warehouse.drop(staging_table)
