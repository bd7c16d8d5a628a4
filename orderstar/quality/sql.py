"""Independent DuckDB SQL reference implementations of the quality checks, used by the tests.

The fragments at the top are shared with the SQL modules of the other packages.
"""

from orderstar.schema import KEY_COLUMNS, ORDER_COLUMNS, TEXT_COLUMNS


def union_all(queries) -> str:
    """Combine `queries` with UNION ALL."""
    return "\nUNION ALL ".join(queries)


def fold(column: str) -> str:
    """Return SQL that lowercases a label and trims trailing spaces for comparison."""
    return f"lower(rtrim({column}, ' '))"


def canonical_spelling_subquery(column: str, table: str = "raw_orders") -> str:
    """Build a subquery mapping each normalized value (`family`) to its `canonical` spelling."""
    return f"""(
    SELECT lower(canonical) AS family, canonical
    FROM (SELECT rtrim({column}, ' ') AS canonical, count(*) AS uses FROM {table} GROUP BY 1)
    QUALIFY row_number() OVER (PARTITION BY lower(canonical) ORDER BY uses DESC, canonical) = 1)"""


ALL_COLUMNS = ", ".join(ORDER_COLUMNS)
NORMALIZED_KEYS = ", ".join(
    f"{fold(c)} AS {c}" if c in TEXT_COLUMNS else c for c in KEY_COLUMNS
)
NORMALIZED_COLUMNS = f"{NORMALIZED_KEYS}, price_inr, rating, rating_count"
STAR_MEASURES = """round(price_inr, 2)::DECIMAL(10,2) AS price_inr,
    round(rating, 2)::DECIMAL(4,2) AS rating, rating_count::INT AS rating_count"""

OVERSIZED = {
    "state": "length(rtrim(state, ' ')) > 100",
    "city": "length(rtrim(city, ' ')) > 100",
    "restaurant_name": "length(rtrim(restaurant_name, ' ')) > 200",
    "location": "length(rtrim(location, ' ')) > 200",
    "category": "length(rtrim(category, ' ')) > 200",
    "dish_name": "length(rtrim(dish_name, ' ')) > 200",
    "price_inr": "abs(round(price_inr, 2)) >= 100000000",
    "rating": "abs(round(rating, 2)) >= 100",
    "rating_count": "rating_count NOT BETWEEN -2147483648 AND 2147483647",
}
HAS_TYPE_VIOLATION = f"coalesce({' OR '.join(OVERSIZED.values())}, false)"
HAS_NULL_KEY = "(" + " OR ".join(f"{c} IS NULL" for c in KEY_COLUMNS) + ")"
HAS_BLANK = "(" + " OR ".join(f"rtrim({c}, ' ') = ''" for c in TEXT_COLUMNS) + ")"

CANONICALIZED_ORDERS = "(SELECT {} FROM raw_orders {})".format(
    ", ".join(
        f"{c}_map.canonical AS {c}" if c in TEXT_COLUMNS else c for c in ORDER_COLUMNS
    ),
    " ".join(
        f"LEFT JOIN {canonical_spelling_subquery(c)} {c}_map ON {c}_map.family = {fold('raw_orders.' + c)}"
        for c in TEXT_COLUMNS
    ),
)

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'

# Export lines, with their fields parsed into the list column `f`.
SPLIT_LINES = rf"""(
    SELECT *, regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{9}}') AS well_formed,
        [CASE WHEN x LIKE '"%' THEN replace(substr(x, 2, length(x) - 2), '""', '"')
              WHEN x NOT IN ('', '\N') THEN x END
         FOR x IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)] AS f
    FROM order_export_lines)"""


def valid_line_predicate(
    amount_digits: str = "{1,12}", count_digits: str = "{1,18}"
) -> str:
    """Build a predicate that validates a `SPLIT_LINES` row. Digit limits are regex quantifiers."""
    amount_pattern = rf"-?\d{amount_digits}(\.\d{{1,6}})?"
    return rf"""(well_formed
        AND (f[3] IS NULL OR regexp_full_match(f[3], '\d{{4}}-\d\d-\d\d')
             AND coalesce(try_cast(f[3] AS DATE) >= DATE '0001-01-01', false))
        AND coalesce(regexp_full_match(f[8], '{amount_pattern}'), true)
        AND coalesce(regexp_full_match(f[9], '{amount_pattern}'), true)
        AND coalesce(regexp_full_match(f[10], '-?\d{count_digits}'), true))"""


VALIDATED_LINES = f"""(
    SELECT *, {valid_line_predicate()} AS good FROM {SPLIT_LINES} WHERE line_no <> 1 AND line <> '')"""

NULL_COUNTS_SQL = "SELECT {} FROM raw_orders".format(
    ", ".join(
        f"sum(({c} IS NULL)::INT)::BIGINT AS null_{c.removesuffix('_name').removesuffix('_inr')}"
        for c in ORDER_COLUMNS
    )
)

BLANK_ROWS_SQL = f"SELECT * FROM raw_orders WHERE {HAS_BLANK}"

TYPE_VIOLATIONS_SQL = union_all(
    f"SELECT '{column}' AS column_name, count(*) AS violations FROM raw_orders WHERE {predicate}"
    for column, predicate in OVERSIZED.items()
)

CONFLICTING_ORDERS_SQL = f"""
SELECT {NORMALIZED_KEYS}, count(DISTINCT (price_inr, rating, rating_count)) AS versions,
       min(price_inr) AS min_price, max(price_inr) AS max_price
FROM raw_orders WHERE NOT {HAS_NULL_KEY} GROUP BY ALL HAVING versions > 1"""

DUPLICATE_GROUPS_SQL = f"""
SELECT *, count(*) AS duplicate_count FROM {CANONICALIZED_ORDERS} GROUP BY ALL HAVING count(*) > 1"""

CANONICAL_SPELLINGS_SQL = union_all(
    f"""SELECT '{c}' AS column_name, {c} AS spelling, canonical, count(*) AS row_count
    FROM raw_orders JOIN {canonical_spelling_subquery(c)} ON family = {fold(c)}
    WHERE {c} <> canonical GROUP BY ALL""" for c in TEXT_COLUMNS
)

REJECTED_ROWS_SQL = (
    "SELECT DISTINCT *, concat_ws(',', {}) AS null_keys FROM {} WHERE {}".format(
        ", ".join(f"if({c} IS NULL, '{c}', NULL)" for c in KEY_COLUMNS),
        CANONICALIZED_ORDERS,
        HAS_NULL_KEY,
    )
)

LOAD_RECONCILIATION_SQL = f"""
WITH fates AS (
    SELECT order_date, round(price_inr, 2) AS price,
           CASE WHEN row_number() OVER (PARTITION BY {ALL_COLUMNS}) > 1 THEN 'duplicate'
                WHEN {HAS_TYPE_VIOLATION} THEN 'unfit'
                WHEN {HAS_NULL_KEY} THEN 'rejected' ELSE 'loaded' END AS fate
    FROM (SELECT {NORMALIZED_COLUMNS} FROM raw_orders))
SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS raw_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       count(*) FILTER (fate = 'unfit') AS unfit_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'loaded') AS loaded_rows,
       coalesce(sum(price) FILTER (fate = 'rejected'), 0)::DECIMAL(20,2) AS rejected_revenue,
       coalesce(sum(price) FILTER (fate = 'loaded'), 0)::DECIMAL(20,2) AS loaded_revenue
FROM fates GROUP BY 1"""

IMPORT_FILE_AUDIT_SQL = f"""
SELECT file_name, count(well_formed) AS data_lines,
       count(*) FILTER (NOT well_formed) AS malformed_lines,
       count(*) FILTER (well_formed AND NOT good) AS mistyped_lines,
       count(*) FILTER (good) AS good_lines,
       min(try_cast(f[3] AS DATE)) FILTER (good) AS first_date,
       max(try_cast(f[3] AS DATE)) FILTER (good) AS last_date
FROM (SELECT DISTINCT file_name FROM order_export_lines) LEFT JOIN {VALIDATED_LINES} USING (file_name)
GROUP BY 1"""
