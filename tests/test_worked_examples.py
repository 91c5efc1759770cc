"""Test data quality and analytics queries on small datasets with hand-computed results.

All personal names and document numbers are synthetic.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyard.plans.analytics import queries as analytics
from tallyard.plans.incremental import queries as incremental
from tallyard.plans.indicators import queries as indicators
from tallyard.plans.matching import queries as matching
from tallyard.plans.quality import queries as quality
from tallyard.plans.steps import totals
from tests.support.files import format_client_line
from tests.support.tables import assert_same_rows, collect_tuples, write_tables

A = "A" * 17
B = "B" * 17
C = "C" * 17
WALK_IN = "0" * 17
ORLOV = "1000000001"
TWIN = "1000000002"
KIM = "3000000003"
MARCH, LATER = "01.03.2024", "20.03.2024"

OIL = ("Зуев П.Р.", A, "oil", "2", "1500 руб.", "2015", "Alfa", "M1")
BRAKES = ("Громов", A, "brakes", "1,5", "12 500,50", "2015", "Alfa", "M1")
TASKS = [
    (1, "a.xlsx", MARCH, *OIL),
    (2, "a.xlsx", MARCH, *BRAKES),
    (3, "a.xlsx", LATER, "Зуев", A, "oil", "2 ч", "2000", "15", "Alfa", "M1"),
    (
        4,
        "b.xlsx",
        "Лист3",
        "Нилов Н.",
        B.lower(),
        "oil",
        None,
        "free",
        None,
        None,
        "M2",
    ),
    (5, "b.xlsx", "Лист3", None, WALK_IN, " oil", None, None, None, None, "M2"),
    (8, "a_v2.xlsx", MARCH, *BRAKES),
    (9, "a_v2.xlsx", MARCH, *OIL),
]
EMPLOYEES = [
    (n, name, None, None, 1)
    for n, name in [(1, "Громов"), (2, "Громов И."), (3, "Зуев")]
]
CLIENTS = [
    format_client_line("Орлов Антон Ильич", ORLOV, "000001", A),
    format_client_line("ОРЛОВ Антон Ильич", TWIN, "000001", B),
    format_client_line("Ким Ли", KIM, "12", B),
    format_client_line("Ким Ли Ен", KIM, "000003", C) + "!",
]


def fact(row_no, month, value, loaded, dor_id=1, var_id="7", unit_id=1):
    timestamps = (datetime.strptime(text, "%Y-%m") for text in (month, loaded))
    return (
        row_no,
        next(timestamps),
        dor_id,
        var_id,
        "H",
        value,
        unit_id,
        next(timestamps),
    )


FACTS = [
    fact(1, "2003-01", 10.0, "2003-02"),
    fact(2, "2003-04", 5.0, "2003-05"),
    fact(5, "2003-01", 12.0, "2003-05", var_id=" 7"),
    fact(4, "2003-01", 99.0, "2003-06"),
    fact(6, "2003-04", float("nan"), "2003-07"),
    fact(7, "2004-01", 242.0, "2004-02"),
    fact(8, "2002-12", None, "2003-01", dor_id=-1, var_id="8", unit_id=2),
]

# Test cases: (query, columns to compare (all if empty), expected rows).
EXAMPLES = [
    (quality.dedupe_tasks, "row_no copies", [(1, 2), (2, 2), (3, 1), (4, 1), (5, 1)]),
    (quality.find_resent_sheets, "", [("a_v2.xlsx", MARCH, "a.xlsx", 2)]),
    (incremental.replace_resent_sheets, "", TASKS[2:]),
    (
        quality.parse_prices,
        "",
        [
            ("1500 руб.", 2, 1500, 1500, 1500, True),
            ("12 500,50", 2, 12, 1250050, Decimal("12500.50"), False),
            ("2000", 1, 2000, 2000, 2000, True),
            ("free", 1, None, None, None, False),
        ],
    ),
    (
        quality.type_task_rows,
        "row_no problems",
        [
            (1, ""),
            (2, ""),
            (3, "hours,year"),
            (4, "date,price"),
            (5, "date"),
            (8, ""),
            (9, ""),
        ],
    ),
    (
        quality.validate_client_lines,
        "line_no rule found",
        [(2, "name", "Ким Ли"), (2, "license", "12"), (3, "length", "70")],
    ),
    (
        quality.unmatched_references,
        "",
        [("master", "Нилов", 1, 4), ("vin", B.lower(), 1, 4), ("vin", WALK_IN, 1, 5)],
    ),
    (
        quality.reconcile_fact_totals,
        "",
        [
            (MARCH, 4, 2503100, 6, 5003200, 2),
            (LATER, 1, 2000, 1, 2000, 0),
            ("Лист3", 2, 0, 2, 0, 0),
        ],
    ),
    (
        quality.check_warehouse_keys,
        "",
        [
            ("dim_employee", 3, 0, 0, 0, 1),
            ("dim_client", 4, 0, 1, 1, 2),
            ("dim_model", 2, 0, 0, 0, 1),
            ("dim_car", 4, 0, 1, 1, 2),
            ("fact_order", 9, 2, 3, 4, 3),
        ],
    ),
    (
        quality.unmapped_codes,
        "",
        [("road", "-01", "absent", 1, 0.0), ("indicator", "8", "unnamed", 1, 0.0)],
    ),
    (
        quality.revision_impact,
        "year row_count superseded_count reported_total revised_total",
        [(2002, 1, 0, 0.0, 0.0), (2003, 5, 3, 126.0, 12.0), (2004, 1, 0, 242.0, 242.0)],
    ),
    (quality.reporting_delays, "year late_count", [(2002, 0), (2003, 3), (2004, 0)]),
    (
        analytics.revenue_rollup,
        "",
        [
            ("model", "2024-03", "Alfa", "M1", 5, 1, 2505100),
            ("manufacturer", "2024-03", "Alfa", None, 5, 1, 2505100),
            ("month", "2024-03", None, None, 5, 1, 2505100),
            ("model", "undated", None, "M2", 2, 2, 0),
            ("manufacturer", "undated", None, None, 2, 2, 0),
            ("month", "undated", None, None, 2, 2, 0),
            ("all", None, None, None, 7, 3, 2505100),
        ],
    ),
    (
        analytics.employee_workload,
        "",
        [
            (1, "2024-03", 2, 2, 3, 2500100),
            (2, "2024-03", 2, 2, 3, 2500100),
            (3, "2024-03", 3, 0, 4, 5000),
        ],
    ),
    (
        analytics.client_spend,
        "",
        [
            (ORLOV, 1, 5, 2, 2505100, date(2024, 3, 1), date(2024, 3, 20)),
            (TWIN, 1, 0, 0, 0, None, None),
            (KIM, 2, 0, 0, 0, None, None),
        ],
    ),
    (
        analytics.repeat_repairs,
        "",
        [(3, A, "oil", date(2024, 3, 20), date(2024, 3, 1), 19)],
    ),
    (
        analytics.top_operations_per_model,
        "",
        [
            ("Alfa", "M1", 1, "oil", 3, 0.6, 1500.0),
            ("Alfa", "M1", 2, "brakes", 2, 0.4, 1250050.0),
        ],
    ),
    (analytics.operation_pairs, "", [("brakes", "oil", 1, 1, 3, 1.0)]),
    (matching.similar_clients, "", [(ORLOV, TWIN, "орлов антон ильич", 10)]),
    (
        matching.client_households,
        "",
        [(ORLOV, ORLOV, 1, 1), (TWIN, TWIN, 2, 2), (KIM, TWIN, 2, 2)],
    ),
    (
        matching.repair_mistyped_vins,
        "",
        [(B.lower(), 1, 0, 1, B), (WALK_IN, 1, None, 0, None)],
    ),
    (
        indicators.indicator_series_gaps,
        "first_month last_month missing_months",
        [("2003-02", "2003-03", 2), ("2003-05", "2003-12", 8)],
    ),
    (
        indicators.indicator_year_over_year,
        "month fact year_to_date ratio",
        [
            ("2002-12", 0.0, 0.0, None),
            ("2003-01", 121.0, 121.0, None),
            ("2003-04", 5.0, 126.0, None),
            ("2004-01", 242.0, 242.0, 2.0),
        ],
    ),
    (
        indicators.report_as_of_history,
        "year as_of_month value_count total",
        [
            (2002, "2003-01", 0, 0.0),
            (2003, "2003-02", 1, 10.0),
            (2003, "2003-05", 2, 17.0),
            (2003, "2003-06", 2, 17.0),
            (2003, "2003-07", 1, 12.0),
            (2004, "2004-02", 1, 242.0),
        ],
    ),
]


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("examples"),
        task_rows=TASKS,
        employees=EMPLOYEES,
        client_lines=[(line_no, "list", line) for line_no, line in enumerate(CLIENTS)],
        indicator_facts=FACTS,
        roads=[(1, 1, "North")],
        indicators=[(1, "7", "Wagons"), (2, "8", None)],
    )


@pytest.mark.parametrize(
    "query, columns, expected",
    EXAMPLES,
    ids=[query.__name__ for query, _, _ in EXAMPLES],
)
def test_query_returns_expected_rows(spark, example_dir, query, columns, expected):
    assert_same_rows(
        query(spark, example_dir).select(*columns.split() or ["*"]), expected
    )


def test_computes_task_column_profiles(spark, example_dir):
    profiles = collect_tuples(quality.profile_task_columns(spark, example_dir))
    assert ("operation", 0, 1, 3, 6, "oil", 4) in profiles
    assert ("number_of_hours", 2, 0, 3, 3, "1,5", 2) in profiles


def test_detects_indicator_outlier(spark, tmp_path):
    values = [9.0] * 5 + [10.0] * 2 + [11.0] * 4 + [1000.0]
    facts = [
        fact(row_no, "2003-01", value, "2003-02") for row_no, value in enumerate(values)
    ]
    outliers = indicators.indicator_outliers(
        spark, write_tables(tmp_path, indicator_facts=facts)
    )
    assert_same_rows(outliers, [(11, 1, "7", "H", 1000.0, 10.0, 1.0, 0.6745 * 990)])


def test_totals_are_sorted_by_keys(spark, awkward_dir):
    rows = totals.sort_by_keys(spark, awkward_dir).collect()
    keys = [(row.year, row.dor_id, row.var_id) for row in rows]
    assert len(keys) > 100 and keys == sorted(keys)
