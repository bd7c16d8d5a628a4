"""Independent DuckDB SQL reference queries used to test the results of the batch jobs.

Queries omit `order_id` where the job is free to assign it.
"""

from orderstar.quality.sql import (
    NORMALIZED_COLUMNS,
    NORMALIZED_KEYS,
    HAS_BLANK,
    HAS_NULL_KEY,
    HAS_TYPE_VIOLATION,
    CANONICALIZED_ORDERS,
    STAR_MEASURES,
    canonical_spelling_subquery,
    fold,
    union_all,
)
from orderstar.reports import sql as report_sql
from orderstar.reports.pack import REPORTS
from orderstar.schema import (
    DIMENSIONS,
    FOREIGN_KEYS,
    KEY_COLUMNS,
    ORDER_COLUMNS,
    TEXT_COLUMNS,
)
from orderstar.star.sql import VALIDATED_FACTS

_ORDER_COUNTS = (
    f"(SELECT {NORMALIZED_COLUMNS}, count(*) AS copies FROM raw_orders GROUP BY ALL)"
)

VALIDATE_ORDERS_SQL = union_all(
    [
        f"""SELECT 'blank_rows' AS check_name, '*' AS column_name, count(*) AS violations
        FROM raw_orders WHERE {HAS_BLANK}""",
        f"SELECT 'duplicate_groups', '*', count(*) FROM {_ORDER_COUNTS} WHERE copies > 1",
        f"SELECT 'surplus_rows', '*', coalesce(sum(copies - 1), 0)::BIGINT FROM {_ORDER_COUNTS}",
        *(
            f"SELECT 'null', '{c}', count(*) - count({c}) FROM raw_orders"
            for c in ORDER_COLUMNS
        ),
        *(
            f"SELECT 'blank', '{c}', count(*) FROM raw_orders WHERE {fold(c)} = ''"
            for c in TEXT_COLUMNS
        ),
    ]
)

CLEAN_ORDERS_SQL = f"SELECT DISTINCT * FROM {CANONICALIZED_ORDERS}"

REBUILD_STAR_SQL = f"""
SELECT {", ".join(KEY_COLUMNS)}, {STAR_MEASURES}
FROM (SELECT DISTINCT * FROM {CANONICALIZED_ORDERS} WHERE NOT {HAS_TYPE_VIOLATION} AND NOT {HAS_NULL_KEY})"""

RUN_FULL_ANALYSIS_SQL = f"""
WITH clean AS {_ORDER_COUNTS}, fit AS (FROM clean WHERE NOT {HAS_TYPE_VIOLATION})
SELECT 'raw' AS stage, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'blank', count(*) FROM raw_orders WHERE {HAS_BLANK}
UNION ALL SELECT 'duplicate_groups', count(*) FROM clean WHERE copies > 1
UNION ALL SELECT 'clean', count(*) FROM clean
UNION ALL SELECT 'unfit', count(*) FROM clean WHERE {HAS_TYPE_VIOLATION}
UNION ALL SELECT 'rejected', count(*) FROM fit WHERE {HAS_NULL_KEY}
UNION ALL SELECT 'fact_orders', count(*) FROM fit WHERE NOT {HAS_NULL_KEY}
UNION ALL SELECT 'dim_date', count(DISTINCT order_date) FROM fit
UNION ALL SELECT 'dim_location', count(*) FROM (SELECT DISTINCT state, city, location FROM fit)
UNION ALL SELECT 'dim_restaurant', count(*) FROM (SELECT DISTINCT restaurant_name FROM fit)
UNION ALL SELECT 'dim_category', count(*) FROM (SELECT DISTINCT category FROM fit)
UNION ALL SELECT 'dim_dish', count(*) FROM (SELECT DISTINCT dish_name FROM fit)"""

PUBLISH_REPORT_PACK_SQL = union_all(
    "SELECT '{}' AS report, count(*) AS row_count FROM ({})".format(
        name, getattr(report_sql, f"{name.upper()}_SQL")
    )
    for name in REPORTS
)

EXPORT_FLAT_ORDERS_SQL = """
SELECT order_id, state, city, full_date AS order_date, restaurant_name, location, category,
       dish_name, price_inr, rating, rating_count
FROM hist_fact_orders
LEFT JOIN hist_dim_date USING (date_id)
LEFT JOIN hist_dim_location USING (location_id)
LEFT JOIN hist_dim_restaurant USING (restaurant_id)
LEFT JOIN hist_dim_category USING (category_id)
LEFT JOIN hist_dim_dish USING (dish_id)"""

MERGE_FEED_INTO_STAR_SQL = f"""
SELECT {NORMALIZED_KEYS}, {STAR_MEASURES}
FROM (FROM order_feed WHERE NOT {HAS_TYPE_VIOLATION} AND NOT {HAS_NULL_KEY})
EXCEPT SELECT {NORMALIZED_COLUMNS} FROM ({EXPORT_FLAT_ORDERS_SQL})"""

INSERT_STAGED_FACTS_SQL = f"SELECT * FROM {VALIDATED_FACTS}"

UPSERT_DIM_DISH_SQL = f"""
SELECT dish_id, dish_name, dish_id AS stored_id FROM hist_dim_dish
UNION ALL
SELECT (SELECT coalesce(max(dish_id), 0) FROM hist_dim_dish)
       + row_number() OVER (ORDER BY canonical), canonical, NULL
FROM {canonical_spelling_subquery("dish_name", "order_feed")}
ANTI JOIN hist_dim_dish ON family = {fold("dish_name")}
WHERE length(canonical) <= 200"""

REFRESH_RUNNING_REVENUE_SQL = f"""
SELECT year, month, count(status) AS added_orders, sum(price_inr)::DECIMAL(20,2) AS total_revenue,
       (sum(sum(price_inr)) OVER (ORDER BY year, month))::DECIMAL(30,2) AS running_total_revenue
FROM (FROM hist_fact_orders UNION ALL BY NAME FROM {VALIDATED_FACTS} WHERE status = 'inserted')
JOIN hist_dim_date USING (date_id)
GROUP BY 1, 2"""

_CANONICAL_ID_JOINS = " ".join(f"""LEFT JOIN (
        SELECT {d.id_column}, min({d.id_column}) OVER (
            PARTITION BY {", ".join(map(fold, d.text_columns)) or "full_date"}) AS new_{d.id_column}
        FROM hist_{d.table}) USING ({d.id_column})""" for d in DIMENSIONS)
_MERGED_KEY_COUNT = " + ".join(
    f"coalesce({key} <> new_{key}, false)::INT" for key in FOREIGN_KEYS
)
_CLEARED_KEY_COUNT = " + ".join(
    f"({key} IS NOT NULL AND new_{key} IS NULL)::INT" for key in FOREIGN_KEYS
)

REPAIR_STAR_KEYS_SQL = f"""
SELECT f.* REPLACE ({", ".join(f"new_{key} AS {key}" for key in FOREIGN_KEYS)}),
       {_MERGED_KEY_COUNT} AS merged_keys, {_CLEARED_KEY_COUNT} AS cleared_keys
FROM hist_fact_orders f {_CANONICAL_ID_JOINS}"""
