"""Independent DuckDB reference queries for testing each stream's final result.

The star load query omits `order_id` because the job is free to choose its values.
"""

from orderstar.quality.sql import (
    NORMALIZED_COLUMNS,
    HAS_BLANK,
    HAS_NULL_KEY,
    HAS_TYPE_VIOLATION,
    STAR_MEASURES,
)
from orderstar.schema import KEY_COLUMNS

STREAM_DEDUPLICATE_ORDERS_SQL = f"SELECT DISTINCT {NORMALIZED_COLUMNS} FROM order_feed"

STREAM_QUALITY_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
       count(*) FILTER (
           {HAS_NULL_KEY} OR price_inr IS NULL OR rating IS NULL OR rating_count IS NULL
       ) AS null_rows,
       count(*) FILTER ({HAS_NULL_KEY}) AS null_key_rows,
       count(*) FILTER ({HAS_BLANK}) AS blank_rows,
       count(*) FILTER (received_at::DATE - order_date >= 2) AS late_rows
FROM order_feed GROUP BY 1"""

STREAM_STAR_LOAD_SQL = f"""
SELECT {", ".join(KEY_COLUMNS)}, {STAR_MEASURES}
FROM (FROM ({STREAM_DEDUPLICATE_ORDERS_SQL}) WHERE NOT {HAS_TYPE_VIOLATION} AND NOT {HAS_NULL_KEY})"""

STREAM_DAILY_CITY_KPIS_SQL = f"""
SELECT order_date, city, count(*) AS total_orders, sum(price_inr)::DECIMAL(20,2) AS total_revenue,
       avg(rating) AS avg_rating
FROM ({STREAM_STAR_LOAD_SQL}) GROUP BY ALL"""

STREAM_TOP_RESTAURANTS_PER_CITY_SQL = f"""
SELECT city, restaurant_name, count(*) AS total_orders,
       (row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, restaurant_name))::INT AS rn
FROM ({STREAM_DEDUPLICATE_ORDERS_SQL}) WHERE NOT {HAS_NULL_KEY}
GROUP BY 1, 2 QUALIFY rn <= 3"""

STREAM_LATEST_MENU_SQL = f"""
SELECT DISTINCT ON (city, restaurant_name, dish_name)
       city, restaurant_name, dish_name, message_id, order_date, price_inr, rating, rating_count
FROM (SELECT message_id, received_at, {NORMALIZED_COLUMNS} FROM order_feed)
WHERE city IS NOT NULL AND restaurant_name IS NOT NULL AND dish_name IS NOT NULL
  AND price_inr IS NOT NULL AND order_date <= received_at::DATE
ORDER BY order_date DESC, message_id DESC"""
