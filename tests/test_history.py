"""Test that monthly point-in-time totals match across query plans and avoid needless shuffles."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from tallyard.plans.indicators.history import compute_point_in_time_totals
from tallyard.session import GROUP_LIMIT_SETTING
from tests.support.plans import operators, explain_plan
from tests.support.tables import assert_same_rows, create_dataframe, settings


def fact(
    row_no: int, unit_id: int | None, month: int, value: float | None, loaded: int
) -> tuple:
    """Build a fact row dated in ``month`` of 2003 and loaded in month ``loaded`` of 2004."""
    return (
        row_no,
        datetime(2003, month, 1),
        1,
        "7",
        "H",
        value,
        unit_id,
        datetime(2004, loaded, 9),
    )


def get_shuffle_keys(df: DataFrame) -> list[set[str]]:
    """Return the hash partitioning columns of each shuffle in the query plan."""
    exchanges = "\n".join(operators([explain_plan(df)], "Exchange"))
    partitionings = re.findall(r"hashpartitioning\(.*", exchanges)
    return [set(re.findall(r"(\w+)#", keys)) for keys in partitionings]


@pytest.mark.parametrize("group_limit", ["100", "3", "1"])
def test_totals_handle_null_duplicate_and_stale_rows_across_plans(spark, group_limit):
    facts = [
        fact(10, 1, 1, 1.0, loaded=1),
        fact(11, 1, 1, 2.0, loaded=1),
        fact(11, 1, 1, 2.0, loaded=1),
        fact(5, 1, 1, 99.0, loaded=2),
        fact(20, 1, 1, None, loaded=3),
        fact(12, 2, 1, 10.0, loaded=1),
        fact(21, 2, 1, float("inf"), loaded=4),
        fact(12, 3, 2, 100.0, loaded=2),
        fact(22, 3, 2, float("nan"), loaded=4),
        fact(30, None, 1, 7.0, loaded=5),
        (31, datetime(2003, 1, 1), 1, "7", "H", 7.0, 1, None),
        (32, datetime(2003, 1, 1), 2, " 7", "H", 5.0, 1, datetime(2004, 6, 1)),
    ]
    with settings(spark, {GROUP_LIMIT_SETTING: group_limit}):
        assert_same_rows(
            compute_point_in_time_totals(
                create_dataframe(spark, facts, "indicator_facts")
            ),
            [
                ("7", "H", 1, 2003, "2004-01", 2, 12.0),
                ("7", "H", 1, 2003, "2004-02", 3, 112.0),
                ("7", "H", 1, 2003, "2004-03", 2, 110.0),
                ("7", "H", 1, 2003, "2004-04", 0, 0.0),
                ("7", "H", 2, 2003, "2004-06", 1, 5.0),
            ],
        )


def test_empty_input_returns_no_totals(spark):
    assert_same_rows(
        compute_point_in_time_totals(create_dataframe(spark, [], "indicator_facts")), []
    )


@pytest.mark.parametrize("units, reduced_first", [(50, False), (1, True)])
def test_only_hot_keys_are_preaggregated_by_month_before_window(
    spark, units, reduced_first
):
    facts = [fact(n, n % units, 1, 1.0, loaded=1) for n in range(100)]
    with settings(spark, {GROUP_LIMIT_SETTING: "4"}):
        totals_df = compute_point_in_time_totals(
            create_dataframe(spark, facts, "indicator_facts")
        )
        fact_key_shuffles = [
            keys
            for keys in get_shuffle_keys(totals_df)
            if {"unit_id", "fact_date"} <= keys
        ]
        assert ["first" in keys for keys in fact_key_shuffles] == [
            True
        ] * reduced_first + [False]
        assert_same_rows(
            totals_df, [("7", "H", 1, 2003, "2004-01", units, float(units))]
        )
