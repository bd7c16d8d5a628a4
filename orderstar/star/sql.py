"""Independent DuckDB SQL reference implementations of the dimension and key queries, for tests."""

from orderstar.quality.sql import (
    NORMALIZED_COLUMNS,
    OVERSIZED,
    CANONICALIZED_ORDERS,
    STAR_MEASURES,
    fold,
    union_all,
)
from orderstar.schema import DIMENSIONS, MEASURE_COLUMNS, ORDER_COLUMNS

# The deduplicated staged facts with their insert status.
VALIDATED_FACTS = """(
    SELECT *, CASE WHEN order_id IS NULL THEN 'null_key'
                   WHEN order_id IN (SELECT order_id FROM hist_fact_orders) THEN 'existing_key'
                   WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'repeated_key'
                   WHEN {} THEN 'missing_parent' ELSE 'inserted' END AS status
    FROM (SELECT DISTINCT * FROM staged_facts))""".format(
    " OR ".join(
        f"{d.id_column} IS NOT NULL AND {d.id_column} NOT IN (SELECT #1 FROM hist_{d.table})"
        for d in DIMENSIONS
    )
)


def _surrogate_key_sql(id_column: str, columns: tuple[str, ...], source: str) -> str:
    order_by = ", ".join(f"{column} NULLS FIRST" for column in columns)
    return f"""
SELECT row_number() OVER (ORDER BY {order_by}) AS {id_column}, *
FROM (SELECT DISTINCT {", ".join(columns)} FROM {source})"""


def _canonical_id_join_sql(dimension: str, *labels: str) -> str:
    keys = ", ".join(f"{fold(label)} AS {label}" for label in labels)
    lookup_sql = f"SELECT {keys}, min({dimension}_id) AS {dimension}_id FROM hist_dim_{dimension}"
    return f"JOIN ({lookup_sql} GROUP BY ALL) USING ({', '.join(labels)})"


BUILD_DIM_DATE_SQL = """
SELECT row_number() OVER (ORDER BY d) AS date_id, d AS full_date, year(d)::INT AS year,
       month(d)::INT AS month, monthname(d) AS month_name, quarter(d)::INT AS quarter,
       strftime(d, '%U')::INT + (dayofweek(date_trunc('year', d)) <> 0)::INT AS week,
       day(d)::INT AS day
FROM (SELECT DISTINCT order_date AS d FROM raw_orders WHERE order_date IS NOT NULL)"""

BUILD_DIM_LOCATION_SQL = _surrogate_key_sql(
    "location_id", ("state", "city", "location"), CANONICALIZED_ORDERS
)

BUILD_DIM_RESTAURANT_SQL = _surrogate_key_sql(
    "restaurant_id", ("restaurant_name",), CANONICALIZED_ORDERS
)

BUILD_DIM_CATEGORY_SQL = _surrogate_key_sql(
    "category_id", ("category",), CANONICALIZED_ORDERS
)

BUILD_DIM_DISH_SQL = _surrogate_key_sql("dish_id", ("dish_name",), CANONICALIZED_ORDERS)

ASSIGN_SURROGATE_KEYS_SQL = _surrogate_key_sql("order_id", ORDER_COLUMNS, "raw_orders")

LOOKUP_FACT_KEYS_SQL = f"""
SELECT message_id, date_id, {STAR_MEASURES}, location_id, restaurant_id, category_id, dish_id
FROM (SELECT message_id, {NORMALIZED_COLUMNS} FROM order_feed
      WHERE ({" OR ".join(OVERSIZED[column] for column in MEASURE_COLUMNS)}) IS NOT TRUE)
JOIN (SELECT full_date AS order_date, min(date_id) AS date_id FROM hist_dim_date GROUP BY 1)
    USING (order_date)
{_canonical_id_join_sql("location", "state", "city", "location")}
{_canonical_id_join_sql("restaurant", "restaurant_name")}
{_canonical_id_join_sql("category", "category")}
{_canonical_id_join_sql("dish", "dish_name")}"""

KEY_VIOLATIONS_SQL = """
WITH facts AS (FROM hist_fact_orders UNION ALL FROM staged_facts)
SELECT 'fact_orders' AS table_name, 'order_id' AS column_name, 'primary' AS kind,
       count(*) - count(DISTINCT order_id) AS violations
FROM facts
UNION ALL """ + union_all(
    f"""SELECT '{d.table}', '{d.id_column}', 'primary', count(*) - count(DISTINCT {d.id_column})
    FROM hist_{d.table}
    UNION ALL SELECT 'fact_orders', '{d.id_column}', 'foreign', count({d.id_column})
    FROM facts ANTI JOIN hist_{d.table} USING ({d.id_column})"""
    for d in DIMENSIONS
)

UNUSED_DIMENSION_MEMBERS_SQL = union_all(
    f"""SELECT '{d.name}' AS dimension, {d.id_column} AS member_id
    FROM hist_{d.table} ANTI JOIN hist_fact_orders USING ({d.id_column})"""
    for d in DIMENSIONS
)
