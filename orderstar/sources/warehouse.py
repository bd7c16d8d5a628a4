"""A catalog database of Parquet tables, with writes that are safe to interrupt."""

import re
from collections.abc import Sequence
from functools import cached_property
from typing import Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession

from orderstar.session import is_local
from orderstar.sources import files
from orderstar.sources.footers import get_column_max_values
from orderstar.sources.scratch import scratch_path

_STAGED = "__staged"
_RETIRED = "__retired"
_DEFINITION_FILE = "_definition.sql"


class Warehouse:
    """Manage the tables in database `name`, creating it at `location` if it does not exist.

    A table is replaced by writing a staging table and swapping it in, so a job can read the table
    it replaces, and an interruption at any point leaves a complete version.
    Each table should have one writer at a time.

    Without a metastore, the catalog is lost when the application ends. Reopening the same
    location registers the tables again from the DDL file stored in each table's directory.

    On a cluster, a new warehouse needs a `location` or a `spark.sql.warehouse.dir`. Spark's default
    is rejected because it is a local directory.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = _validate_identifier(name)
        already_exists = spark.catalog.databaseExists(name)
        if location is None:
            if not already_exists:
                _require_shared_warehouse_dir(spark)
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
        else:
            location = files.qualified(spark.sparkContext, location)
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :uri", {"uri": location}
            )
            if already_exists and self.location != location:
                raise ValueError(
                    f"{name} already exists at {self.location}, not at {location}"
                )
        if not already_exists:
            self._register_stored_tables()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in scratch space, for trial runs of a job."""
        return cls(spark, f"scratch_{uuid4().hex}", scratch_path(spark, "warehouse"))

    @cached_property
    def location(self) -> str:
        """The root directory of the database."""
        return unquote(self.spark.catalog.getDatabase(self.name).locationUri)

    def use(self) -> None:
        """Make this the session's current database, so that SQL can use unqualified table names."""
        self.spark.catalog.setCurrentDatabase(self.name)

    def qualified(self, table: str) -> str:
        """Return the database-qualified name of `table`."""
        return f"{self.name}.{_validate_identifier(table)}"

    def has(self, table: str) -> bool:
        """Return whether a version of `table` has been published."""
        return self._exists(table) or self._exists(table + _RETIRED)

    def read(self, table: str) -> DataFrame:
        """Refresh and read the current version of `table`."""
        name = self.qualified(self._current(table))
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def maxima(self, table: str, columns: Sequence[str]) -> Row:
        """Return the maximum of each of the integer `columns`, using Parquet footer statistics."""
        return get_column_max_values(
            self.spark, self.qualified(self._current(table)), columns
        )

    def stage(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write the next version of `table` without publishing it, and return it for validation."""
        staging_table = table + _STAGED
        self._drop(staging_table)
        # Register the table before inserting, so that the next run can drop a partial write.
        self._create(staging_table, _get_schema_ddl(df), partition_by)
        self._insert(staging_table, df)
        return self.spark.table(self.qualified(staging_table))

    def publish(self, table: str) -> None:
        """Swap in the version of `table` that `stage` has just written."""
        if self._exists(table):
            self._drop(table + _RETIRED)
            self._rename(table, table + _RETIRED)
        self._rename(table + _STAGED, table)
        self._drop(table + _RETIRED)

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the contents of `table` with `df` and return the published table."""
        self.stage(table, df, partition_by)
        self.publish(table)
        return self.read(table)

    def create(self, table: str, schema: str, partition_by: Sequence[str] = ()) -> None:
        """Create `table` from a DDL schema such as "id bigint, name string", unless it exists."""
        if not self.has(table):
            self._create(table, schema, partition_by)

    def create_like(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty `table` with the schema of `df`, unless it exists."""
        self.create(table, _get_schema_ddl(df), partition_by)

    def partition_columns(self, table: str) -> list[str]:
        """Return the partition columns of `table`."""
        return self._partition_columns(self._current(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` to `table`, creating the table if it does not exist."""
        self.create_like(table, df)
        self._insert(self._current(table), df)

    def overwrite_partitions(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions of `table` present in `df` (dynamic overwrite)."""
        self.create_like(table, df, partition_by)
        if self.partition_columns(table) != list(partition_by):
            raise ValueError(
                f"{self.qualified(table)} is not partitioned by {list(partition_by)}"
            )
        self._insert(self._current(table), df, overwrite=True)

    def drop(self, table: str) -> None:
        """Drop `table` if it exists, keeping any staged version."""
        self._drop(table + _RETIRED)
        self._drop(table)

    def _current(self, table: str) -> str:
        """Return `table`, or its retired version if a swap was interrupted between the renames."""
        if not self._exists(table) and self._exists(table + _RETIRED):
            return table + _RETIRED
        return table

    def _exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def _partition_columns(self, table: str) -> list[str]:
        description = self.spark.sql(
            f"DESCRIBE TABLE {self.qualified(table)}"
        ).collect()
        names = [row.col_name for row in description]
        return names[names.index("# col_name") + 1 :] if "# col_name" in names else []

    def _create(self, table: str, schema: str, partition_by: Sequence[str]) -> None:
        definition = f"({schema}) USING parquet"
        if partition_by:
            definition += " OPTIONS (partitionOverwriteMode 'dynamic')"
            definition += f" PARTITIONED BY ({', '.join(map(_validate_identifier, partition_by))})"
        self.spark.sql(f"CREATE TABLE {self.qualified(table)} {definition}")
        path = f"{self.location}/{table.lower()}/{_DEFINITION_FILE}"
        files.write_text(self.spark.sparkContext, path, definition)

    def _register_stored_tables(self) -> None:
        pattern = f"{self.location}/*/{_DEFINITION_FILE}"
        definitions_by_path = files.read_texts(self.spark.sparkContext, pattern)
        if not definitions_by_path:
            return
        # Spark only creates managed tables in empty directories, so use a temporary location first.
        self._relocate(f"DATABASE {self.name}", scratch_path(self.spark, "empty"))
        try:
            for path, definition in definitions_by_path.items():
                name = self.qualified(path.split("/")[-2])
                self.spark.sql(f"CREATE TABLE {name} {definition}")
                self._relocate(
                    f"TABLE {name}", path.removesuffix(f"/{_DEFINITION_FILE}")
                )
                if "PARTITIONED BY" in definition:
                    self.spark.catalog.recoverPartitions(name)
        finally:
            self._relocate(f"DATABASE {self.name}", self.location)

    def _relocate(self, target: str, location: str) -> None:
        self.spark.sql(f"ALTER {target} SET LOCATION :uri", {"uri": location})

    def _insert(self, table: str, df: DataFrame, overwrite: bool = False) -> None:
        name = self.qualified(table)
        df.select(self.spark.table(name).columns).write.insertInto(name, overwrite)

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} RENAME TO {self.qualified(new_name)}"
        )
        if self._partition_columns(new_name):
            # Spark's built-in catalog keeps the old partition locations if the path needs escaping.
            self.spark.sql(f"REPAIR TABLE {self.qualified(new_name)} SYNC PARTITIONS")

    def _drop(self, table: str) -> None:
        if self._exists(table):
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")


def _require_shared_warehouse_dir(spark: SparkSession) -> None:
    path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if (
        not is_local(spark)
        and path.startswith("file:")
        and path.endswith("/spark-warehouse")
    ):
        raise RuntimeError(
            f"Executors cannot reach {path}. Give the warehouse a location, "
            "or set spark.sql.warehouse.dir to a shared folder."
        )


def _get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(
        f"{_validate_identifier(column)} {dtype}" for column, dtype in df.dtypes
    )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a plain name of letters, digits and underscores"
        )
    return name
