"""Test scalar functions on hand-picked cases and against Python's built-in string methods."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyard.functions import dates, numbers, text
from tests.support import tables
from tests.support.tables import create_dataframe, collect_tuples

NBSP = "\N{NO-BREAK SPACE}"

TEXT_CASES = {
    text.drop_abbreviations: {
        "Зуев П.Р.": "Зуев",
        "Зуев.П": "",
        " Smith J.R.  jr ": "Smith jr",
    },
    text.first_initial: {"Зуев П.Р.": "П", "🚗. Зуев": "🚗", ".А": ".", "Зуев": None},
    numbers.first_run_price: {
        "12 500 руб.": 12,
        "99.50": 99,
        "-300": 300,
        "free": None,
    },
    numbers.all_digits_price: {
        "12 500 руб.": 12500,
        "99.50": 9950,
        "٣٤": None,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    },
    numbers.parse_amount: {
        f"12{NBSP}500,50 руб.": Decimal("12500.50"),
        "-300": -300,
        "5.": 5,
        "1.234": None,
        "от 5": None,
        "1" * 13: None,
    },
    numbers.parse_hours: {
        "1,5": Decimal("1.5"),
        "9999.99": Decimal("9999.99"),
        "2 ч": None,
        "2\n": None,
    },
    numbers.parse_integer: {"-7": -7, "007": 7, " 7": None, "7.0": None},
    dates.parse_day: {
        "29.02.2024": date(2024, 2, 29),
        "29.02.2023": None,
        "1.3.2024": None,
        "01.03.2024\n": None,
    },
    dates.sheet_month: {"31.12.2024": "2024-12", "Лист3": "undated", None: "undated"},
}


def evaluate(spark, expression, values, data_type="STRING") -> list:
    df = create_dataframe(spark, [(value,) for value in values], f"value {data_type}")
    return [
        result for (result,) in collect_tuples(df.repartition(1).select(expression))
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_cases(spark, function, ansi):
    cases = {None: None, **TEXT_CASES[function]}
    with tables.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, function("value"), cases) == list(cases.values())


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(f"{text.WHITESPACE}   ..яZ07+-🚗\N{ZERO WIDTH SPACE}"), min_size=50
    )
)
def test_text_functions_match_python(spark, values):
    results = F.array(
        text.strip("value"),
        text.strip(F.col("value")),
        text.drop_abbreviations("value"),
        text.drop_abbreviations(text.drop_abbreviations("value")),
        text.zero_pad("value", 3),
        text.slice_chars("value", 1, 4),
        *text.split_full_name("value"),
    )
    for value, actual in zip(values, evaluate(spark, results, values), strict=True):
        cleaned = " ".join(word for word in value.split() if "." not in word)
        parts = [*value.split(" ", 2), None, None][:3]
        assert actual == [
            *[value.strip()] * 2,
            cleaned,
            cleaned,
            value.zfill(3),
            value[1:4],
            *parts,
        ]


def test_drop_abbreviations_handles_very_long_strings(spark):
    word = "я" * 300_000
    values = [f"{word}. {word}", "а.б " * 100_000 + " " * 100_000 + "в"]
    assert evaluate(spark, text.drop_abbreviations("value"), values) == [word, "в"]


def test_currency_formatting_matches_python(spark):
    values = [1300.5, 2.675, 0.125, 0.375, -1234567.891, 0.0, 1e15]
    formatted = evaluate(
        spark, numbers.format_with_unit("value", "₽"), [*values, None], "DOUBLE"
    )
    assert formatted == [*(f"{value:,.2f} ₽" for value in values), None]


def test_large_doubles_are_formatted_without_scientific_notation(spark):
    values = [12345678.0, -98765432.25, 1.5, float("inf"), None]
    formatted = evaluate(spark, numbers.plain_number("value"), values, "DOUBLE")
    assert formatted == ["12345678.0", "-98765432.25", "1.5", "Infinity", None]


def test_parse_timestamp(spark):
    expected = [datetime(2003, 1, 31, 10, 30), None]
    assert (
        evaluate(spark, dates.parse_timestamp("value"), ["2003-01-31 10:30", None])
        == expected
    )
    custom_format_expr = dates.parse_timestamp("value", "dd.MM.yyyy HH:mm")
    assert evaluate(spark, custom_format_expr, ["31.01.2003 10:30", None]) == expected
    with pytest.raises(PySparkException, match="Not a timestamp: вчера"):
        create_dataframe(spark, [("вчера",)], "value STRING").select(
            dates.parse_timestamp("value")
        ).collect()


def test_date_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2003, 1, 1),
        datetime(2003, 12, 31, 23, 59, 59, 999999),
        datetime(2004, 1, 1),
    ]
    month = dates.month_label(dates.month_index("value"))
    with tables.settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert evaluate(spark, month, timestamps, "TIMESTAMP_NTZ") == [
            "2003-01",
            "2003-12",
            "2004-01",
        ]
        in_year_flags = evaluate(
            spark, dates.in_year("value", 2003), timestamps, "TIMESTAMP_NTZ"
        )
    assert in_year_flags == [True, True, False]
