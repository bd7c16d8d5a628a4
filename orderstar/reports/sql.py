"""Independent DuckDB SQL reference implementations of the standard reports, used by the tests."""

_BY_DATE = "hist_fact_orders JOIN hist_dim_date USING (date_id)"
_BY_PLACE = "hist_fact_orders JOIN hist_dim_location USING (location_id)"
_BY_CATEGORY = "hist_fact_orders JOIN hist_dim_category USING (category_id)"


def _divide_half_up(dividend: str, divisor: str) -> str:
    """Build SQL that divides and rounds half up, using only integer arithmetic."""
    int_dividend = f"({dividend})::HUGEINT"
    return f"(sign({int_dividend}) * ((2 * abs({int_dividend}) + {divisor}) // (2 * {divisor})))::BIGINT"


def _formatted_kpi_sql(hundredths_expr: str, unit: str, name: str) -> str:
    return f"""
SELECT if(n < 0, '-', '') || format('{{:,}}.{{:02d}}', abs(n) // 100, abs(n) % 100)
       || ' {unit}' AS {name}
FROM (SELECT {hundredths_expr} AS n FROM hist_fact_orders)"""


def _top_ten_by_orders_sql(label: str, dimension: str) -> str:
    return f"""
SELECT {label}, count(*) AS total_orders
FROM hist_fact_orders JOIN hist_dim_{dimension} USING ({dimension}_id)
GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10"""


_MEAN_RATING = f"({_divide_half_up('sum(rating) * 1000000', 'count(rating)')} * 0.000001)::DECIMAL(8,6)"

TOTAL_ORDERS_SQL = "SELECT count(*) AS total_orders FROM hist_fact_orders"

TOTAL_REVENUE_SQL = _formatted_kpi_sql(
    _divide_half_up("sum(price_inr) * 100", "1000000"), "INR Million", "total_revenue"
)

AVG_DISH_PRICE_SQL = _formatted_kpi_sql(
    _divide_half_up("sum(price_inr) * 100", "count(price_inr)"), "INR", "avg_dish_price"
)

AVG_RATING_SQL = f"SELECT {_MEAN_RATING} AS avg_rating FROM hist_fact_orders"

MONTHLY_ORDERS_SQL = f"""
SELECT year, month, month_name, count(*) AS total_orders FROM {_BY_DATE}
GROUP BY ALL ORDER BY ALL"""

QUARTERLY_ORDERS_SQL = f"""
SELECT year, quarter, count(*) AS total_orders FROM {_BY_DATE} GROUP BY ALL ORDER BY ALL"""

YEARLY_ORDERS_SQL = f"""
SELECT year, count(*) AS total_orders FROM {_BY_DATE} GROUP BY ALL ORDER BY ALL"""

ORDERS_BY_WEEKDAY_SQL = f"""
SELECT dayname(full_date) AS day_name, count(*) AS total_orders FROM {_BY_DATE}
GROUP BY 1 ORDER BY min(dayofweek(full_date))"""

RUNNING_REVENUE_SQL = f"""
SELECT year, month, month_name, sum(price_inr)::DECIMAL(20,2) AS total_revenue,
       (sum(sum(price_inr)) OVER so_far)::DECIMAL(30,2) AS running_total_revenue
FROM {_BY_DATE}
GROUP BY 1, 2, 3 WINDOW so_far AS (ORDER BY year, month) ORDER BY 1, 2"""

REVENUE_BY_STATE_SQL = f"""
SELECT state, sum(price_inr)::DECIMAL(20,2) AS total_revenue FROM {_BY_PLACE}
GROUP BY ALL ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST"""

ORDERS_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS total_orders FROM {_BY_CATEGORY}
GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST"""

CUISINE_PERFORMANCE_SQL = f"""
SELECT category, count(*) AS total_orders, {_MEAN_RATING} AS avg_rating FROM {_BY_CATEGORY}
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"""

ORDERS_BY_PRICE_RANGE_SQL = """
WITH ranges(label, low, high) AS (
    VALUES ('Under 100', -99999999.99, 99.99), ('100 - 199', 100, 199),
           ('200 - 299', 200, 299), ('300 - 399', 300, 399))
SELECT coalesce(label, '500+') AS price_range, count(*) AS total_orders
FROM hist_fact_orders LEFT JOIN ranges ON price_inr BETWEEN low AND high
GROUP BY ALL ORDER BY 2 DESC, 1"""

RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS rating_count FROM hist_fact_orders
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"""

TOP_CITIES_SQL = _top_ten_by_orders_sql("city", "location")

TOP_RESTAURANTS_SQL = _top_ten_by_orders_sql("restaurant_name", "restaurant")

TOP_DISHES_SQL = _top_ten_by_orders_sql("dish_name", "dish")

TOP_RESTAURANTS_PER_CITY_SQL = f"""
SELECT city, restaurant_name, count(*) AS total_orders, (row_number() OVER standings)::INT AS rn
FROM {_BY_PLACE} JOIN hist_dim_restaurant USING (restaurant_id)
GROUP BY 1, 2
WINDOW standings AS (PARTITION BY city ORDER BY count(*) DESC, restaurant_name NULLS FIRST)
QUALIFY rn <= 3 ORDER BY 1 NULLS FIRST, 4"""

TOP_DISHES_PER_CATEGORY_SQL = f"""
SELECT category, dish_name, count(*) AS total_orders, (dense_rank() OVER standings)::INT AS rnk
FROM {_BY_CATEGORY} JOIN hist_dim_dish USING (dish_id)
GROUP BY 1, 2
WINDOW standings AS (PARTITION BY category ORDER BY count(*) DESC)
QUALIFY rnk <= 5 ORDER BY 1 NULLS FIRST, 4, 2 NULLS FIRST"""
