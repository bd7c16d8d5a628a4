from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from orderstar.quality.cleaning import clean, deduplicate
from orderstar.quality.spellings import canonicalize_text
from orderstar.sources.datasets import raw_orders
from orderstar.sources.scratch import materialize
from tests.builders import make_dataframe
from tests.comparison import sort_rows, collect_sorted_rows


def canonical(spark, names: list) -> list:
    df = make_dataframe(spark, "id int, name string", enumerate(names))
    return [name for _, name in collect_sorted_rows(canonicalize_text(df, ["name"]))]


def test_canonicalize_text_ignores_trailing_spaces(spark):
    assert canonical(spark, ["Wok", "Wok ", "WOK", " Wok", None]) == [
        *["Wok"] * 3,
        " Wok",
        None,
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    names=st.lists(st.none() | st.text("aAéÉ \t", max_size=2), min_size=15, max_size=40)
)
def test_canonicalize_text_uses_most_frequent_spelling(spark, names):
    counts = Counter(name.rstrip(" ") for name in names if name is not None)
    canonical_by_key = {}
    for _, spelling in sort_rows(
        (-count, spelling) for spelling, count in counts.items()
    ):
        canonical_by_key.setdefault(spelling.lower(), spelling)
    expected = [
        None if name is None else canonical_by_key[name.rstrip(" ").lower()]
        for name in names
    ]
    assert canonical(spark, names) == expected


def test_clean_is_idempotent(spark, awkward_dir):
    cleaned_df = materialize(clean(raw_orders(spark, awkward_dir)))
    assert collect_sorted_rows(clean(cleaned_df)) == collect_sorted_rows(cleaned_df)


def test_deduplicate_keeps_distinct_orders_when_key_includes_order_id(spark):
    df = make_dataframe(
        spark, "order_id int, dish string", [(1, "Dosa"), (1, "Dosa"), (2, "Dosa")]
    )
    assert deduplicate(df, ["dish"]).count() == 1
    assert deduplicate(df, ["order_id", "dish"]).count() == 2
