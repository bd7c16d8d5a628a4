"""Generate complete test datasets. The edge-case dataset is synthetic and deliberately corrupted."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from orderstar.schema import (
    EXPORT_LINE_SCHEMA,
    FACT_SCHEMA,
    FEED_SCHEMA,
    LISTING_SCHEMA,
    ORDER_SCHEMA,
    STAR_SCHEMAS,
)
from orderstar.sources.exports import EXPORT_LAYOUT
from tests.builders import make_date_member, fact, order, write_parquet

SCHEMAS = {
    "raw_orders": ORDER_SCHEMA,
    "order_export_lines": EXPORT_LINE_SCHEMA,
    "order_feed": FEED_SCHEMA,
    "staged_facts": FACT_SCHEMA,
    "menu_listings": LISTING_SCHEMA,
    **{f"hist_{table}": schema for table, schema in STAR_SCHEMAS.items()},
}
HEADER = ",".join(field.header for field in EXPORT_LAYOUT)

# Disable auto-broadcast joins and partition coalescing so small tables get large-table query plans.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# The edge-case dataset runs with those settings, in a time zone with daylight saving time.
SESSION_SETTINGS = {
    "sample": {},
    "awkward": LARGE_DATA_CONF | {"spark.sql.session.timeZone": "America/New_York"},
    "empty": {},
}

_EDGE_CASE_VALUES = {
    "state": ["ka", "KA  ", "MH", "", None, "s" * 100 + " ", "s" * 101],
    "city": [
        "BENGALURU",
        " Bengaluru",
        "Pune",
        "Pune\t",
        "  ",
        None,
        "🌶" * 100,
        "🌶" * 101,
    ],
    "order_date": [
        "2024-12-31",
        "2025-01-05",
        "2000-12-31",
        "1970-01-01",
        "2028-02-29",
        None,
    ],
    "restaurant_name": [
        "udupi ",
        "Café",
        "CAFÉ",
        "Café",
        'The "Wok"',
        "",
        None,
        "r" * 201,
    ],
    "location": ["central", "Ring Road, East", "Central ", " ", None],
    "category": ["SOUTH", "नाश्ता", "North", "north", "", None, "c" * 200],
    "dish_name": ["dosa", "Dosa ", "Idli", "IDLI", "\\N", "\t", "", None, "d" * 3200],
    "price_inr": [
        "100.001",
        "100.004",
        "100.005",
        0,
        -5,
        "99999999.994",
        "99999999.995",
        None,
    ],
    "rating": ["4.004", "99.994999", "99.995", "-99.995", 0, None],
    "rating_count": [0, -1, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, None],
}
_MALFORMED_FIELDS = [
    '"',
    'a"b',
    '"a"b',
    '""',
    "\\N",
    " 1",
    "1.",
    "1e3",
    "2025-02-30",
    "2025-1-1",
    ",",
]
_RESTAURANTS = [
    *("Udupi", "udupi ", "Udupi", "", None, None, "Café", "Wok", "Woks"),
    *(
        "Spice Garden",
        "spice gardens",
        "Spice Gardenz ",
        "Spice Gadren",
        "Spicé Garden",
    ),
    *("Tandoori", "Tandoor", "Tandoori🌶", "TANDOORI"),
]
_PRICES = [
    None,
    -20,
    0,
    5,
    "99.99",
    100,
    100,
    199,
    "199.01",
    200,
    "399.5",
    450,
    500,
    2500,
]


def write_empty_dataset(output_dir: Path) -> str:
    """Write a dataset of empty tables."""
    return _write_tables(output_dir, dict.fromkeys(SCHEMAS, ()))


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    """Write a dataset with nulls, ties, duplicates, orphan keys, boundary values and hot keys."""
    rng = random.Random(seed)
    days = [date(2025, 1, 1)] * 2 + [
        date(2022, 11, 20) + timedelta(23 * k) for k in range(18)
    ]
    facts = [_random_fact(rng, order_id) for order_id in range(1, 1200, 2)]
    staged = [
        _random_fact(rng, rng.choice([None, 2000, *range(1150, 1300)]))
        for _ in range(120)
    ]
    # These timestamps span New York's daylight saving gap from 02:00 to 03:00.
    before_dst = datetime(2025, 3, 9, 0, 30)
    arrival_times = [before_dst + timedelta(minutes=50 * k) for k in range(5)]
    arrival_times += [datetime(2025, 1, day, 23, 59) for day in (1, 2, 3)]
    tables = {
        "raw_orders": [_random_order(rng) for _ in range(600)],
        "order_feed": [
            (k, rng.choice(arrival_times), *_random_order(rng)) for k in range(400)
        ],
        "order_export_lines": _random_export_lines(rng),
        "staged_facts": staged + staged[:20] + facts[:3],
        "menu_listings": [
            *enumerate([*_EDGE_CASE_VALUES["dish_name"], "with", "(Half)", "Dosa with"])
        ],
        "hist_fact_orders": facts,
        "hist_dim_date": [
            make_date_member(date_id, day) for date_id, day in enumerate(days, 1)
        ],
        "hist_dim_location": [
            (1, "KA", "Bengaluru", "Central"),
            (2, "ka", "Bengaluru ", "CENTRAL"),
            (3, "MH", "Pune", "Central"),
            (4, "KA", "Pune", None),
            (5, None, None, None),
            (6, "", "", " "),
            (50, "GA", "Panaji", "Unused"),
        ],
        "hist_dim_restaurant": list(enumerate(_RESTAURANTS, 1)),
        "hist_dim_category": list(enumerate(["South", "South", "North", "", None], 1)),
        "hist_dim_dish": list(
            enumerate(["Dosa", "DOSA", "Dosa", "", None, "Vada", "Upma"], 1)
        ),
    }
    return _write_tables(output_dir, tables)


def _random_order(rng: random.Random) -> tuple:
    override_columns = rng.sample(
        list(_EDGE_CASE_VALUES), rng.choice([0, 0, 1, 1, 2, 3])
    )
    return order(
        **{column: rng.choice(_EDGE_CASE_VALUES[column]) for column in override_columns}
    )


def _random_fact(rng: random.Random, order_id: int | None) -> tuple:
    def random_foreign_key(num_members: int) -> int | None:
        return (
            1
            if rng.random() < 1 / 3
            else rng.choice([None, *range(1, num_members + 2)])
        )

    return fact(
        order_id,
        date_id=random_foreign_key(20),
        price_inr=rng.choice(_PRICES),
        rating=rng.choice([None, 0, 1, "3.33", 4, 4, 5, "99.99"]),
        rating_count=rng.choice([None, -1, 0, 10, 10, 2**31 - 1]),
        location_id=random_foreign_key(6),
        restaurant_id=random_foreign_key(len(_RESTAURANTS)),
        category_id=random_foreign_key(5),
        dish_id=random_foreign_key(7),
    )


def _random_export_lines(rng: random.Random) -> list[tuple]:
    def format_field(value) -> str:
        if rng.random() < 0.03:
            return rng.choice(_MALFORMED_FIELDS)
        if value is None:
            return rng.choice(["", "\\N"])
        text = str(value)
        omit_quotes = text and not set(text) & set(',"\\') and rng.random() < 0.8
        return text if omit_quotes else '"' + text.replace('"', '""') + '"'

    def make_lines(count: int) -> list[str]:
        return [",".join(map(format_field, _random_order(rng))) for _ in range(count)]

    files = {
        "large.csv": [
            HEADER,
            *make_lines(200),
            "",
            "  ",
            HEADER,
            "KA,Beng",
            *make_lines(50),
        ],
        "no header.csv": make_lines(5),
        "empty first line.csv": ["", *make_lines(5)],
        "header_only.csv": [HEADER],
    }
    return [
        (name, k, line)
        for name, lines in files.items()
        for k, line in enumerate(lines, 1)
    ]


def _write_tables(output_dir: Path, tables: dict) -> str:
    for table, rows in tables.items():
        write_parquet(output_dir / f"{table}.parquet", SCHEMAS[table], rows)
    return str(output_dir)
