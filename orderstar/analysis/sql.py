"""DuckDB SQL reference implementations of the exact analyses, used as independent test oracles.

The queries favour readability over speed; some compare all pairs, which the library never does.
"""

_ORDERS_WITH_LOCATION = "hist_fact_orders JOIN hist_dim_location USING (location_id)"
_ORDERS_WITH_LOCATION_AND_DATE = (
    f"{_ORDERS_WITH_LOCATION} JOIN hist_dim_date USING (date_id)"
)
_ORDERS_WITH_RESTAURANT = (
    "hist_fact_orders JOIN hist_dim_restaurant USING (restaurant_id)"
)
_MONTH_START = "date_trunc('month', full_date)::DATE AS month_start"

GEO_KPI_ROLLUP_SQL = f"""
SELECT ['location', 'city', 'state', 'all'][bit_count(grouping(state, city, location)) + 1]
       AS level, state, city, location, count(*) AS total_orders,
       sum(price_inr)::DECIMAL(20,2) AS total_revenue, avg(price_inr) AS avg_price,
       avg(rating) AS avg_rating,
       sum(price_inr) / (SELECT nullif(sum(price_inr), 0) FROM {_ORDERS_WITH_LOCATION}) AS revenue_share
FROM {_ORDERS_WITH_LOCATION} GROUP BY ROLLUP (state, city, location) HAVING count(*) > 0"""

CITY_PRICE_MIX_SQL = f"""
SELECT city, count(*) FILTER (price_inr < 100) AS under_100,
       count(*) FILTER (price_inr BETWEEN 100 AND 199.99) AS from_100,
       count(*) FILTER (price_inr BETWEEN 200 AND 299.99) AS from_200,
       count(*) FILTER (price_inr BETWEEN 300 AND 399.99) AS from_300,
       count(*) FILTER (price_inr BETWEEN 400 AND 499.99) AS from_400,
       count(*) FILTER (price_inr >= 500) AS from_500,
       count(*) FILTER (price_inr IS NULL) AS no_price
FROM {_ORDERS_WITH_LOCATION} GROUP BY 1"""

_INDEX_ITERATIONS = "".join(
    f""",
base_{step} AS MATERIALIZED (
    SELECT dish_id, avg(price / price_index) AS base
    FROM sales JOIN index_{step} USING (city) GROUP BY 1),
index_{step + 1} AS MATERIALIZED (
    SELECT city, n AS total_orders, x * sum(n) OVER () / sum(x * n) OVER () AS price_index
    FROM (SELECT city, count(*) AS n, sum(price) / sum(base) AS x
          FROM sales JOIN base_{step} USING (dish_id) GROUP BY 1))"""
    for step in range(10)
)

CITY_PRICE_INDEX_SQL = f"""
WITH sales AS MATERIALIZED (
    SELECT city, dish_id, price_inr::DOUBLE AS price FROM {_ORDERS_WITH_LOCATION}
    WHERE price_inr > 0 AND dish_id IS NOT NULL AND city IS NOT NULL),
index_0 AS (SELECT DISTINCT city, 1 AS price_index FROM sales){_INDEX_ITERATIONS}
SELECT * FROM index_10"""

WEEKLY_CATEGORY_SHARE_SQL = """
SELECT year, week, category, count(*) AS total_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY year, week) AS order_share
FROM hist_fact_orders JOIN hist_dim_date USING (date_id) JOIN hist_dim_category USING (category_id)
GROUP BY 1, 2, 3"""

CITY_MONTHLY_GROWTH_SQL = f"""
WITH months AS (SELECT city, {_MONTH_START}, count(*) AS n FROM {_ORDERS_WITH_LOCATION_AND_DATE} GROUP BY ALL)
SELECT now.city, now.month_start, now.n AS total_orders,
       now.n / m.n - 1 AS month_growth, now.n / y.n - 1 AS year_growth
FROM months now
LEFT JOIN months m
    ON m.city IS NOT DISTINCT FROM now.city AND m.month_start + INTERVAL 1 MONTH = now.month_start
LEFT JOIN months y
    ON y.city IS NOT DISTINCT FROM now.city AND y.month_start + INTERVAL 1 YEAR = now.month_start"""

ROLLING_CITY_REVENUE_SQL = f"""
WITH sales AS (SELECT city, full_date, order_id, price_inr FROM {_ORDERS_WITH_LOCATION_AND_DATE}),
calendar AS (
    SELECT city, unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE
           AS full_date
    FROM sales GROUP BY 1),
days AS (
    SELECT city, full_date, count(order_id) AS total_orders,
           coalesce(sum(price_inr), 0)::DECIMAL(20,2) AS revenue
    FROM (FROM sales UNION ALL BY NAME FROM calendar) GROUP BY ALL)
SELECT *, (sum(revenue) OVER (w ROWS 6 PRECEDING))::DECIMAL(30,2) AS revenue_7d,
       (sum(revenue) OVER (w ROWS 27 PRECEDING))::DECIMAL(30,2) AS revenue_28d,
       (sum(revenue) OVER w)::DECIMAL(30,2) AS running_revenue
FROM days WINDOW w AS (PARTITION BY city ORDER BY full_date)"""

CITY_LEADER_CHANGES_SQL = f"""
WITH standings AS (
    SELECT *, (row_number() OVER (
        PARTITION BY city, month_start ORDER BY total_orders DESC, restaurant_name NULLS FIRST
    ))::INT AS rn
    FROM (SELECT city, {_MONTH_START}, restaurant_name, count(*) AS total_orders
          FROM {_ORDERS_WITH_LOCATION_AND_DATE} JOIN hist_dim_restaurant USING (restaurant_id) GROUP BY ALL))
SELECT now.city, now.month_start, now.rn, now.restaurant_name, now.total_orders,
       earlier.rn AS previous_rn
FROM standings now
LEFT JOIN standings earlier
    ON earlier.city IS NOT DISTINCT FROM now.city
    AND earlier.restaurant_name IS NOT DISTINCT FROM now.restaurant_name
    AND earlier.month_start + INTERVAL 1 MONTH = now.month_start
WHERE now.rn <= 3"""

CATEGORY_PRICE_PERCENTILES_SQL = """
SELECT category, n AS priced_orders,
       prices[(25 * n + 99) // 100] AS p25, prices[(50 * n + 99) // 100] AS p50,
       prices[(75 * n + 99) // 100] AS p75, prices[(99 * n + 99) // 100] AS p99
FROM (SELECT category, count(*) AS n, list(price_inr ORDER BY price_inr) AS prices
      FROM hist_fact_orders JOIN hist_dim_category USING (category_id)
      WHERE price_inr IS NOT NULL GROUP BY 1)"""

PRICE_OUTLIERS_SQL = """
WITH medians AS (
    SELECT dish_id, list(price_inr ORDER BY price_inr)[(count(*) + 1) // 2] AS median_price
    FROM hist_fact_orders WHERE price_inr IS NOT NULL GROUP BY 1 HAVING count(*) >= 5)
SELECT order_id, dish_id, price_inr, median_price,
       if(price_inr > median_price, 'high', 'low') AS direction
FROM hist_fact_orders JOIN medians USING (dish_id)
WHERE median_price > 0 AND price_inr NOT BETWEEN median_price * 0.25 AND median_price * 4"""

MENU_PRICE_HISTORY_SQL = """
WITH days AS (
    SELECT restaurant_id, location_id, dish_id, full_date, max(price_inr) AS price_inr
    FROM hist_fact_orders JOIN hist_dim_date USING (date_id)
    WHERE restaurant_id IS NOT NULL AND location_id IS NOT NULL AND dish_id IS NOT NULL
      AND price_inr IS NOT NULL
    GROUP BY ALL),
islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY restaurant_id, location_id, dish_id ORDER BY full_date)
        - row_number() OVER (
            PARTITION BY restaurant_id, location_id, dish_id, price_inr ORDER BY full_date
        ) AS island
    FROM days),
runs AS (
    SELECT restaurant_id, location_id, dish_id, price_inr, island, min(full_date) AS valid_from
    FROM islands GROUP BY ALL)
SELECT restaurant_id, location_id, dish_id, valid_from, lead(valid_from) OVER item AS valid_to,
       price_inr, lag(price_inr) OVER item AS previous_price
FROM runs WINDOW item AS (PARTITION BY restaurant_id, location_id, dish_id ORDER BY valid_from)"""

RESTAURANT_REVENUE_PARETO_SQL = f"""
SELECT *, row_number() OVER ranking AS revenue_rank,
       (sum(total_revenue) OVER ranking)::DECIMAL(30,2) AS running_revenue,
       sum(total_revenue) OVER ranking / nullif(sum(total_revenue) OVER (), 0) AS running_share
FROM (SELECT restaurant_name, coalesce(sum(price_inr), 0)::DECIMAL(20,2) AS total_revenue
      FROM {_ORDERS_WITH_RESTAURANT} GROUP BY 1)
WINDOW ranking AS (ORDER BY total_revenue DESC, restaurant_name NULLS FIRST)"""

RESTAURANT_SCORECARD_SQL = f"""
SELECT restaurant_name, count(*) AS total_orders, sum(price_inr)::DECIMAL(20,2) AS total_revenue,
       count(DISTINCT location_id) AS outlets, count(DISTINCT dish_id) AS dishes,
       sum(rating * votes) / sum(votes) AS weighted_rating,
       first(dish_name ORDER BY dish_orders DESC, dish_name) AS top_dish
FROM (SELECT *, if(rating IS NOT NULL AND rating_count > 0, rating_count, NULL) AS votes,
             count(dish_name) OVER (PARTITION BY restaurant_name, dish_name) AS dish_orders
      FROM {_ORDERS_WITH_RESTAURANT} LEFT JOIN hist_dim_dish USING (dish_id))
GROUP BY 1"""

MENU_OVERLAP_PAIRS_SQL = """
WITH menus AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant_id) AS size
    FROM (SELECT DISTINCT restaurant_id, dish_id FROM hist_fact_orders WHERE dish_id IS NOT NULL)
    QUALIFY size >= 5)
SELECT a.restaurant_id AS restaurant_a, b.restaurant_id AS restaurant_b, count(*) AS shared_dishes,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM menus a JOIN menus b ON a.dish_id = b.dish_id AND a.restaurant_id < b.restaurant_id
GROUP BY 1, 2, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))"""

# DuckDB's levenshtein counts bytes, so it only prefilters pairs for a character-level check.
RESTAURANT_NAME_CLUSTERS_SQL = """
WITH RECURSIVE names AS (
    SELECT restaurant_id AS id, lower(rtrim(restaurant_name, ' ')) AS name
    FROM hist_dim_restaurant WHERE length(name) >= 8),
near AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b, a.name AS x, b.name AS y
    FROM names a JOIN names b
        ON abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 4),
links AS MATERIALIZED (
    SELECT a, b FROM near
    WHERE list_bool_or([
        left(x, i) = left(y, i) AND (
            substr(x, i + 2) IN (substr(y, i + 1), substr(y, i + 2))
            OR substr(x, i + 1) = substr(y, i + 2))
        FOR i IN range(length(x) + 1)])),
reach(restaurant_id, other) AS (
    SELECT restaurant_id, restaurant_id FROM hist_dim_restaurant
    UNION SELECT restaurant_id, b FROM reach JOIN links ON other = a)
SELECT restaurant_id, restaurant_name, min(other) AS cluster_id, count(*) AS cluster_size
FROM hist_dim_restaurant JOIN reach USING (restaurant_id) GROUP BY ALL"""

TOP_MERGED_RESTAURANTS_SQL = f"""
SELECT cluster_id, first(restaurant_name ORDER BY n DESC, restaurant_name) AS restaurant_name,
       sum(n)::BIGINT AS total_orders, (sum(n) - max(n))::BIGINT AS misfiled_orders
FROM (SELECT cluster_id, restaurant_name, count(*) AS n
      FROM hist_fact_orders JOIN ({RESTAURANT_NAME_CLUSTERS_SQL}) USING (restaurant_id)
      GROUP BY ALL)
GROUP BY 1 ORDER BY 3 DESC, 1 LIMIT 10"""

DAILY_ORDER_ANOMALIES_SQL = f"""
WITH sales AS (FROM {_ORDERS_WITH_LOCATION_AND_DATE}),
grid AS (
    SELECT city, unnest(generate_series(
        min(full_date), (SELECT max(full_date) FROM hist_dim_date), INTERVAL 1 DAY))::DATE full_date
    FROM sales GROUP BY city),
days AS (
    SELECT grid.city, grid.full_date, count(order_id) AS total_orders
    FROM grid LEFT JOIN sales
        ON grid.full_date = sales.full_date AND grid.city IS NOT DISTINCT FROM sales.city
    GROUP BY ALL)
SELECT city, full_date, total_orders, expected AS expected_orders,
       (total_orders - expected) / greatest(1.4826 * mad, sqrt(expected + 1), expected / 10)
       AS deviation,
       CASE WHEN deviation < -5 THEN 'dip' WHEN deviation > 5 THEN 'spike' END AS anomaly
FROM (SELECT *, median(total_orders::DOUBLE) OVER nearby AS expected,
             mad(total_orders::DOUBLE) OVER nearby AS mad
      FROM days WINDOW nearby AS (PARTITION BY city, dayofweek(full_date) ORDER BY full_date
                                  ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING))"""

REVENUE_BRIDGE_SQL = """
WITH items AS (
    SELECT date_trunc('quarter', full_date)::DATE AS quarter_start,
           concat(restaurant_id, '/', dish_id) AS item, count(*) AS n, sum(price_inr) AS paid
    FROM hist_fact_orders JOIN hist_dim_date USING (date_id)
    WHERE price_inr IS NOT NULL GROUP BY ALL),
earlier AS (
    SELECT (quarter_start + INTERVAL 3 MONTH)::DATE AS quarter_start, item, n AS n0, paid AS paid0
    FROM items),
quarters AS (
    SELECT min(quarter_start) AS opening, unnest(generate_series(
        min(quarter_start), max(quarter_start), INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM items)
SELECT quarter_start, (zero + coalesce(sum(paid0), 0))::DECIMAL(20,2) AS previous_revenue,
       zero + coalesce(sum(n * (paid / n - paid0 / n0)), 0) AS price_effect,
       zero + coalesce(sum((n - n0) * paid0 / n0), 0) AS volume_effect,
       (zero + coalesce(sum(paid) FILTER (n0 IS NULL), 0))::DECIMAL(20,2) AS new_item_revenue,
       (zero + coalesce(sum(paid0) FILTER (n IS NULL), 0))::DECIMAL(20,2) AS lost_item_revenue,
       coalesce(sum(paid), 0)::DECIMAL(20,2) AS revenue
FROM (SELECT quarter_start, if(quarter_start > opening, 0, NULL) AS zero FROM quarters)
LEFT JOIN (FROM items FULL JOIN earlier USING (quarter_start, item)) USING (quarter_start)
GROUP BY quarter_start, zero"""
