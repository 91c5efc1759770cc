"""Properties of the physical plans that matter on a cluster and do not show in results."""

import re

import pytest

from tallyard.plans.analytics import queries as analytics
from tallyard.plans.indicators import queries as indicators
from tallyard.plans.matching import queries as matching
from tallyard.plans.matching.vins import suggest_vins
from tallyard.plans.quality import queries as quality
from tallyard.plans.warehouse import queries as warehouse
from tests.support.files import format_client_line
from tests.support.plans import operators, explain_plan, written_plans
from tests.support.tables import settings, write_tables


@pytest.mark.parametrize(
    "query",
    [
        warehouse.dim_client,
        warehouse.dim_model,
        warehouse.dim_car,
        warehouse.fact_order,
        warehouse.bridge_client_car,
        indicators.enrich_indicators,
        indicators.running_total_rows,
        indicators.report_all_indicators,
        quality.infer_json_schema,
        quality.reconcile_fact_totals,
        analytics.revenue_rollup,
        analytics.client_spend,
    ],
    ids=lambda query: query.__name__,
)
def test_no_table_is_forced_through_python_one_task_or_a_broadcast(
    spark, sample_dir, as_if_huge, query
):
    forbidden = "Python|InArrow|SinglePartition|Cartesian|Broadcast"
    assert re.findall(forbidden, explain_plan(query(spark, sample_dir))) == []


def test_a_report_reads_only_its_rows_and_columns(spark, sample_dir):
    text = explain_plan(indicators.report_cumulative(spark, sample_dir))
    assert "EqualTo(operiod,H)" in text and "StringContains(var_id,4110)" in text
    assert "unit_id" not in text and "row_no" not in text


def test_the_summary_reads_the_facts_once(spark, sample_dir):
    with written_plans() as plans:
        indicators.report_summary_pivot(spark, sample_dir)
    assert sum("indicator_facts" in scan for scan in operators(plans, "Scan")) == 1


def test_frequent_keys_are_not_merged_in_one_task(spark, sample_dir):
    exchanges = operators(
        [explain_plan(quality.approx_frequent_keys(spark, sample_dir))], "Exchange"
    )
    assert any("hashpartitioning(column_name" in exchange for exchange in exchanges)


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory) -> str:
    """Made-up records, half of which have one passport, one VIN or one operation."""
    lines, tasks = [], []
    for n in range(6000):
        own = n * (n % 2)
        fields = f"{own * 1001:010d}", f"{own:06d}", f"{n + 1:017d}"
        lines.append((n, "list", format_client_line("Ким Ли", *fields)))
        tasks.append(
            (n, "a", f"day {n}", None, f"{own:017d}", f"step {own}", *[None] * 5)
        )
    folder = tmp_path_factory.mktemp("skewed")
    write_tables(folder, client_lines=lines, task_rows=tasks)
    return str(folder)


@pytest.mark.parametrize(
    "query, hot_columns",
    [
        (matching.clean_tasks, {"vin", "operation"}),
        (
            matching.resolve_client_identities,
            {"one", "node", "component", "full_client_name"},
        ),
        (warehouse.fact_order_many_to_one, {"passport", "vin", "operation"}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_hot_keys_are_salted(spark, skewed_dir, as_if_huge, caplog, query, hot_columns):
    with settings(spark, {"spark.tallyard.maxGroupRows": "500"}):
        with caplog.at_level("INFO", "tallyard.operators.salting"):
            query(spark, skewed_dir).count()
    assert {
        record.args[1] for record in caplog.records if "Salting" in record.msg
    } >= hot_columns


@pytest.mark.parametrize(
    "query",
    [matching.clean_tasks, matching.repair_mistyped_vins],
    ids=lambda query: query.__name__,
)
def test_more_vins_are_compared_in_more_tasks(spark, tmp_path_factory, query):
    def partitions(cars: int) -> int:
        # A made-up fleet, in which every car has a task with a mistyped VIN.
        vins = [f"TESTCAR{n:010d}" for n in range(cars)]
        lines = [
            (n, "list", format_client_line("Ким Ли", "", "", vin))
            for n, vin in enumerate(vins)
        ]
        tasks = [
            (n, "a", "day", None, f"?{vin[1:]}", *[None] * 6)
            for n, vin in enumerate(vins)
        ]
        folder = write_tables(
            tmp_path_factory.mktemp("fleet"), client_lines=lines, task_rows=tasks
        )
        with settings(
            spark, {"spark.tallyard.maxGroupRows": "25"}
        ), written_plans() as plans:
            plans.append(explain_plan(query(spark, folder)))
        assert not any(
            "rest#" in step for step in operators(plans, "BroadcastExchange")
        )
        counts = re.findall(
            r"hashpartitioning\(position#\d+, rest#\d+, (\d+)\)", "".join(plans)
        )
        return min(map(int, counts))

    assert partitions(400) == 4 * partitions(100)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_every_join_of_vins_gets_more_tasks_as_they_grow(spark, broadcast_limit):
    def partitions(cars: int) -> list[int]:
        # A made-up fleet, in which every car has a task with a mistyped VIN.
        clients = spark.range(cars).selectExpr(
            "format_string('TESTCAR%010d', id) AS vin"
        )
        tasks = clients.selectExpr("'?' || substr(vin, 2) AS vin")
        limits = {
            "spark.tallyard.maxGroupRows": "25",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        }
        with settings(spark, limits), written_plans() as plans:
            plans.append(explain_plan(suggest_vins(tasks, clients)))
        assert operators(plans, "BroadcastExchange") == []
        counts = re.findall(r"(\d+)\), REPARTITION_BY_NUM", "".join(plans))
        assert len(counts) == 2 * len(operators(plans, "SortMergeJoin")) > 0
        return list(map(int, counts))

    assert partitions(1200) == [3 * count for count in partitions(400)]
