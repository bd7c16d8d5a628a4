"""Builders for small test tables. All orders, names and places in the tests are synthetic."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderstar.schema import FEED_SCHEMA, ORDER_SCHEMA, STAR_SCHEMAS
from orderstar.sources.warehouse import Warehouse
from orderstar.star.model import Star

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_ORDER = {
    "state": "KA",
    "city": "Bengaluru",
    "order_date": "2025-01-01",
    "restaurant_name": "Udupi",
    "location": "Central",
    "category": "South",
    "dish_name": "Dosa",
    "price_inr": 100,
    "rating": 4,
    "rating_count": 10,
}
DEFAULT_FACT = {
    "order_id": None,
    "date_id": 1,
    "price_inr": 100,
    "rating": 4,
    "rating_count": 10,
    "location_id": 1,
    "restaurant_id": 1,
    "category_id": 1,
    "dish_id": 1,
}
# Dimension members referenced by `DEFAULT_FACT`, with labels matching `DEFAULT_ORDER`.
DEFAULT_MEMBERS = {
    "dim_date": [(1, "2025-01-01", 2025, 1, "January", 1, 1, 1)],
    "dim_location": [(1, "KA", "Bengaluru", "Central")],
    "dim_restaurant": [(1, "Udupi")],
    "dim_category": [(1, "South")],
    "dim_dish": [(1, "Dosa")],
}


class Outage(Exception):
    """An injected failure that simulates an interrupted job."""


def order(**changes) -> tuple:
    """Build a flat order row from `DEFAULT_ORDER`, overridden by `changes`."""
    return tuple((DEFAULT_ORDER | changes).values())


def make_message(
    message_id: int, received_at: str = "2025-03-01 12:00", **changes
) -> tuple:
    """Build a feed message containing `order(**changes)`."""
    return message_id, received_at, *order(**changes)


def fact(order_id: int | None, **changes) -> tuple:
    """Build a fact row from `DEFAULT_FACT`, overridden by `changes`."""
    return tuple((DEFAULT_FACT | {"order_id": order_id} | changes).values())


def make_date_member(date_id: int, day: date) -> tuple:
    """Build the date dimension row for `day`."""
    week = int(day.strftime("%U")) + (date(day.year, 1, 1).weekday() != 6)
    quarter = (day.month + 2) // 3
    return date_id, day, day.year, day.month, day.strftime("%B"), quarter, week, day.day


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and rows.

    Dates may be ISO strings, and decimals may be numbers or strings.
    """
    fields = dict(field.split(" ") for field in schema.split(", "))
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.table(
        {
            name: _make_arrow_array(values, dtype)
            for (name, dtype), values in zip(fields.items(), columns, strict=True)
        }
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def orders(spark: SparkSession, *rows: Sequence) -> DataFrame:
    """Build a DataFrame of flat orders."""
    return make_dataframe(spark, ORDER_SCHEMA, rows)


def feed(spark: SparkSession, *rows: Sequence) -> DataFrame:
    """Build a DataFrame of feed messages."""
    return make_dataframe(spark, FEED_SCHEMA, rows)


def make_star(
    spark: SparkSession, facts: Iterable[Sequence], **members: Iterable[Sequence]
) -> Star:
    """Build a star schema from `facts`. Omitted dimensions use their row in `DEFAULT_MEMBERS`."""
    rows_by_table = DEFAULT_MEMBERS | members | {"fact_orders": facts}
    return Star(
        lambda table: make_dataframe(spark, STAR_SCHEMAS[table], rows_by_table[table])
    )


def write_parquet(path: Path, schema: str, rows: Iterable[Sequence]) -> None:
    """Write `rows` to a single Parquet file using `make_arrow_table`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def fail_on_call(
    warehouse: Warehouse, method: str, table: str | None = None, number: int = 1
) -> Iterator[None]:
    """Patch `method` to raise `Outage` on call `number`, counting only `table`'s calls if given."""
    original_method = getattr(warehouse, method)
    call_counter = count(1)

    def patched_method(table_name: str, *args):
        if table in (None, table_name) and next(call_counter) == number:
            raise Outage
        return original_method(table_name, *args)

    with patch.object(warehouse, method, patched_method):
        yield


def _make_arrow_array(values: Sequence, dtype: str) -> pa.Array:
    if dtype.startswith("decimal"):
        precision, scale = map(
            int, dtype.removeprefix("decimal(").removesuffix(")").split(",")
        )
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(decimals, pa.decimal128(precision, scale))
    parse = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}.get(
        dtype, str
    )
    return pa.array(
        [parse(v) if isinstance(v, str) else v for v in values], _ARROW_TYPES[dtype]
    )
