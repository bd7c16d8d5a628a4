"""A container for the six tables of the star schema."""

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame

from orderstar.functions.text import normalize_text
from orderstar.schema import DATE, DIMENSIONS, FACT_COLUMNS, FACT_TABLE, Dimension


class Star:
    """A fact table and its five dimensions.

    `load_table` returns the table for a name in `STAR_TABLES`. Tables are loaded lazily, so a
    report only lists the files of the tables it reads.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = cache(load_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> "Star":
        """Create a star from the given tables, such as `fact_orders=..., dim_date=...`."""
        return cls(tables.__getitem__)

    def table(self, name: str) -> DataFrame:
        """Return the table called `name`."""
        return self._open_table(name)

    @property
    def facts(self) -> DataFrame:
        """The fact table: one row per order."""
        return self.table(FACT_TABLE)

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the table for `dimension`."""
        return self.table(dimension.table)

    def natural_keys(self, dimension: Dimension) -> DataFrame:
        """Return each member's id and natural key, using the flat order column names."""
        members = self.members(dimension).withColumnRenamed("full_date", "order_date")
        return members.select(dimension.id_column, *dimension.natural_key)

    def folded_keys(self, dimension: Dimension) -> DataFrame:
        """Return `natural_keys` with the text normalized for joining to orders."""
        return normalize_text(self.natural_keys(dimension), dimension.text_columns)

    def key_counts(self, dimension: Dimension) -> DataFrame | None:
        """Return the order `count` per normalized natural key, or None if the column is absent."""
        members = self.members(dimension).withColumnRenamed("full_date", "order_date")
        return (
            normalize_text(members, dimension.text_columns)
            if "count" in members.columns
            else None
        )

    def label_tables(self, labels: Iterable[str]) -> dict[str, DataFrame]:
        """Return a lookup table of ids and `labels` for each dimension needed, keyed by id column.

        Fact table columns are skipped. Any other label that is not an order text column is read
        from the date dimension.
        """
        dimension_by_column = {
            column: dim for dim in DIMENSIONS for column in dim.text_columns
        }
        labels_by_dimension: dict[Dimension, list[str]] = {}
        for label in labels:
            if label not in FACT_COLUMNS:
                labels_by_dimension.setdefault(
                    dimension_by_column.get(label, DATE), []
                ).append(label)
        return {
            dimension.id_column: self.members(dimension).select(
                dimension.id_column, *columns
            )
            for dimension, columns in labels_by_dimension.items()
        }

    def with_tables(self, **tables: DataFrame) -> "Star":
        """Return a copy with the given tables replaced, for example by a filtered fact table."""
        return Star(lambda name: tables[name] if name in tables else self.table(name))

    def with_date_labels(self, **labels: Column) -> "Star":
        """Return a copy with extra date dimension columns to group the facts by."""
        return self.with_tables(dim_date=self.members(DATE).withColumns(labels))
