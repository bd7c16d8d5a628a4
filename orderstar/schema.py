"""Columns and types of the flat order table, the live feed and the star schema."""

from dataclasses import dataclass

TEXT_COLUMNS = ("state", "city", "restaurant_name", "location", "category", "dish_name")
KEY_COLUMNS = (
    "state",
    "city",
    "order_date",
    "restaurant_name",
    "location",
    "category",
    "dish_name",
)
MEASURE_COLUMNS = ("price_inr", "rating", "rating_count")
ORDER_COLUMNS = KEY_COLUMNS + MEASURE_COLUMNS

# Flat orders use wider numeric types than the star schema so that imports are lossless.
ORDER_SCHEMA = (
    "state string, city string, order_date date, restaurant_name string, location string, "
    "category string, dish_name string, "
    "price_inr decimal(18,6), rating decimal(18,6), rating_count bigint"
)
FEED_SCHEMA = f"message_id bigint, received_at timestamp_ntz, {ORDER_SCHEMA}"
EXPORT_LINE_SCHEMA = "file_name string, line_no bigint, line string"
LISTING_SCHEMA = "listing_id bigint, dish_name string"

# Star schema limits: the maximum label lengths in characters and the data type of each measure.
TEXT_LIMITS = {
    "state": 100,
    "city": 100,
    "restaurant_name": 200,
    "location": 200,
    "category": 200,
    "dish_name": 200,
}
MEASURE_TYPES = {
    "price_inr": "decimal(10,2)",
    "rating": "decimal(4,2)",
    "rating_count": "int",
}
REVENUE_TYPE = "decimal(20,2)"
RUNNING_REVENUE_TYPE = "decimal(30,2)"

RAW_TABLE = "raw_orders"
FACT_TABLE = "fact_orders"
FACT_TYPES = {
    "order_id": "bigint",
    "date_id": "bigint",
    **MEASURE_TYPES,
    "location_id": "bigint",
    "restaurant_id": "bigint",
    "category_id": "bigint",
    "dish_id": "bigint",
}
FACT_COLUMNS = tuple(FACT_TYPES)
FACT_SCHEMA = ", ".join(
    f"{column} {data_type}" for column, data_type in FACT_TYPES.items()
)


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table in the star schema.

    `natural_key` lists the flat order columns that identify a dimension member, and `attributes`
    is the DDL for the columns stored alongside the surrogate key.
    """

    name: str
    natural_key: tuple[str, ...]
    attributes: str

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def schema(self) -> str:
        return f"{self.id_column} bigint, {self.attributes}"

    @property
    def text_columns(self) -> tuple[str, ...]:
        return tuple(column for column in self.natural_key if column in TEXT_COLUMNS)


DATE = Dimension(
    "date",
    ("order_date",),
    "full_date date, year int, month int, month_name string, quarter int, week int, day int",
)
LOCATION = Dimension(
    "location",
    ("state", "city", "location"),
    "state string, city string, location string",
)
RESTAURANT = Dimension("restaurant", ("restaurant_name",), "restaurant_name string")
CATEGORY = Dimension("category", ("category",), "category string")
DISH = Dimension("dish", ("dish_name",), "dish_name string")

DIMENSIONS = (DATE, LOCATION, RESTAURANT, CATEGORY, DISH)
FOREIGN_KEYS = tuple(dimension.id_column for dimension in DIMENSIONS)

# Listed in publish order: dimensions first, then the fact table that references them.
STAR_SCHEMAS = {
    **{dimension.table: dimension.schema for dimension in DIMENSIONS},
    FACT_TABLE: FACT_SCHEMA,
}
STAR_TABLES = tuple(STAR_SCHEMAS)
