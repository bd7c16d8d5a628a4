"""Idempotent upserts into Parquet tables, which do not support row-level updates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.joins import join_null_safe
from orderstar.sources.compaction import filter_partitions, get_partition_values
from orderstar.sources.scratch import materialize
from orderstar.sources.warehouse import Warehouse


@dataclass(frozen=True)
class KeyedTable:
    """A table that is unique on `keys` and up to date after every batch.

    By default each batch rewrites the whole table, which suits small tables. For large tables, set
    `buckets` to hash-partition by `key_bucket`, so a batch rewrites only the affected partitions.
    """

    name: str
    keys: Sequence[str]
    buckets: int | None = None

    @property
    def _pending(self) -> str:
        return f"{self.name}_pending"

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the table without the `key_bucket` column."""
        return warehouse.read(self.name).drop("key_bucket")

    def upsert(self, warehouse: Warehouse, updates: DataFrame) -> None:
        """Insert `updates`, replacing any existing rows with the same keys."""
        if not warehouse.has(self.name):
            warehouse.replace(self.name, self._bucketed(updates), self._partitioning)
            return
        unchanged = join_null_safe(
            self._near(warehouse, updates), updates, self.keys, "left_anti"
        )
        if self.buckets:
            warehouse.replace(self._pending, updates.unionByName(unchanged))
            self._finish_pending(warehouse)
        else:
            warehouse.replace(self.name, updates.unionByName(unchanged))

    def add(
        self, warehouse: Warehouse, increments: DataFrame, batch_id: int
    ) -> DataFrame:
        """Add a batch's `increments` to the running totals per key and return the updated rows.

        Each row stores the `batch_id` of its last update, so replays are not double-counted.
        """
        updates = increments.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if warehouse.has(self.name):
            existing = join_null_safe(
                self._near(warehouse, updates), updates, self.keys, "left_semi"
            )
            already_applied = existing.filter(F.col("batch_id") == batch_id)
            sum_exprs = (
                F.sum(name).cast(dtype).alias(name)
                for name, dtype in increments.dtypes
                if name not in self.keys
            )
            combined = existing.unionByName(
                join_null_safe(updates, already_applied, self.keys, "left_anti")
            )
            updates = combined.groupBy(*self.keys).agg(
                *sum_exprs, F.max("batch_id").alias("batch_id")
            )
        updates = materialize(updates)
        self.upsert(warehouse, updates)
        return updates.drop("batch_id")

    @property
    def _partitioning(self) -> list[str]:
        return ["key_bucket"] if self.buckets else []

    def _bucketed(self, df: DataFrame) -> DataFrame:
        if not self.buckets:
            return df
        return self._with_bucket(df).hint("rebalance", "key_bucket")

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "key_bucket", F.pmod(F.hash(*self.keys), F.lit(self.buckets))
        )

    def _near(self, warehouse: Warehouse, updates: DataFrame) -> DataFrame:
        """Read the buckets affected by `updates`, or the whole table if it is not bucketed."""
        if not self.buckets:
            return warehouse.read(self.name)
        self._finish_pending(warehouse)
        affected_buckets = get_partition_values(
            self._with_bucket(updates), "key_bucket"
        )
        return filter_partitions(
            warehouse.read(self.name), "key_bucket", affected_buckets
        ).drop("key_bucket")

    def _finish_pending(self, warehouse: Warehouse) -> None:
        """Apply any staged bucket overwrites.

        Overwriting partitions is not atomic, so the staging table is kept until the write succeeds.
        """
        if warehouse.has(self._pending):
            staged = self._bucketed(warehouse.read(self._pending))
            warehouse.overwrite_partitions(self.name, staged, self._partitioning)
            warehouse.drop(self._pending)
