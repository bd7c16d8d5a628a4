from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderstar.functions.dates import week_number, weekday_number
from orderstar.functions.money import format_amount, price_band, standard_price_range
from orderstar.functions.rules import OVERFLOW_BOUNDS, oversize_checks, rejection_reason
from orderstar.functions.text import folded, is_blank, without_accents, words
from orderstar.schema import MEASURE_TYPES
from tests.builders import make_dataframe, order, orders
from tests.comparison import collect_rows


def assert_function_outputs(spark, function, input_type: str, expected: dict) -> None:
    input_df = make_dataframe(
        spark, f"x {input_type}", [(value,) for value in expected]
    )
    results = [
        result for (result,) in collect_rows(input_df.select(function(F.col("x"))))
    ]
    assert dict(zip(expected, results)) == expected


def test_folding_ignores_only_case_and_trailing_spaces(spark):
    cases = {
        "CAFÉ  ": "café",
        " Wok": " wok",
        "Wok\t": "wok\t",
        "Wok\xa0": "wok\xa0",
        None: None,
    }
    assert_function_outputs(spark, folded, "string", cases)


def test_is_blank_matches_empty_or_space_only_strings(spark):
    cases = {
        "": True,
        "   ": True,
        "\t": False,
        "\xa0": False,
        " a": False,
        None: False,
    }
    assert_function_outputs(spark, is_blank, "string", cases)


def test_strips_accents_but_preserves_indic_vowel_signs(spark):
    cases = {
        "Crêpe": "Crepe",
        "Crêpe": "Crepe",
        "JALAPEÑO": "JALAPENO",
        "रसोई": "रसोई",
    }
    assert_function_outputs(spark, without_accents, "string", cases)


def test_words_tokenizes_any_script(spark):
    cases = {"Chicken 65, नाश्ता 🌶": ["Chicken", "65", "नाश्ता"], "--": [], None: None}
    assert_function_outputs(spark, words, "string", cases)


@pytest.mark.parametrize(
    ("week_start", "first_weekday"), [("sunday", 6), ("monday", 0)]
)
def test_week_number_matches_reference_implementation(spark, week_start, first_weekday):
    expected, week = {}, 0
    for day in (date(1999, 1, 1) + timedelta(offset) for offset in range(366 * 29)):
        week = (
            1
            if (day.month, day.day) == (1, 1)
            else week + (day.weekday() == first_weekday)
        )
        expected[day] = week
    assert max(expected.values()) == 54
    assert_function_outputs(
        spark, lambda date_col: week_number(date_col, week_start), "date", expected
    )


def test_format_amount_rounds_half_up(spark):
    cases = {
        "1.125": "1.13 INR",
        "-1.125": "-1.13 INR",
        "-0.004": "0.00 INR",
        "1234567.5": "1,234,567.50 INR",
        None: None,
    }
    assert_function_outputs(
        spark, lambda amount: format_amount(amount, "INR"), "decimal(18,6)", cases
    )


def test_standard_price_range_defaults_to_last_bucket(spark):
    cases = {-1: "Under 100", 99.99: "Under 100", 100: "100 - 199", 399: "300 - 399"}
    cases |= dict.fromkeys([199.01, 299.99, 399.01, 450, 500, None], "500+")
    assert_function_outputs(spark, standard_price_range, "decimal(10,2)", cases)


def test_invalid_arguments_raise_value_error(spark):
    with pytest.raises(ValueError, match="week_start"):
        weekday_number("day", "friday")
    with pytest.raises(ValueError, match="ascending"):
        price_band(F.col("price"), [200, 100])


@pytest.mark.parametrize("column", MEASURE_TYPES)
def test_overflow_bounds_match_star_schema_types(spark, column):
    step = 1 if column == "rating_count" else Decimal("0.000001")
    values = [
        bound + offset * step
        for bound in OVERFLOW_BOUNDS[column]
        for offset in (-1, 0, 1)
    ]
    df = orders(spark, *(order(**{column: value}) for value in values))
    overflows = F.col(column).try_cast(MEASURE_TYPES[column]).isNull()
    assert collect_rows(df.select(oversize_checks()[column])) == collect_rows(
        df.select(overflows)
    )


def test_rejection_reason_prioritizes_oversize_value_over_null_key(spark):
    df = orders(
        spark,
        order(state="s" * 100 + "  ", dish_name="", price_inr=None),
        order(city=None),
        order(city=None, state="s" * 101),
    )
    assert collect_rows(df.select(rejection_reason())) == [
        (None,),
        ("null_key",),
        ("unfit",),
    ]
