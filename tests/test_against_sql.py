"""Check that each query with a SQL equivalent matches DuckDB's rows, column names and types."""

import pytest
from pyspark.errors import PySparkException

from tallyard.plans.analytics import queries as analytics
from tallyard.plans.analytics import sql as analytics_sql
from tallyard.plans.incremental import queries as incremental
from tallyard.plans.incremental import sql as incremental_sql
from tallyard.plans.indicators import queries as indicators
from tallyard.plans.indicators import sql as indicators_sql
from tallyard.plans.landing import queries as landing
from tallyard.plans.landing import sql as landing_sql
from tallyard.plans.matching import queries as matching
from tallyard.plans.matching import sql as matching_sql
from tallyard.plans.quality import queries as quality
from tallyard.plans.quality import sql as quality_sql
from tallyard.plans.steps import formats, lookups, rows, totals, values
from tallyard.plans.steps import sql as steps_sql
from tallyard.plans.warehouse import queries as warehouse
from tallyard.plans.warehouse import sql as warehouse_sql
from tallyard.plans.warehouse.orders import fact_order_many_to_one
from tests.support.tables import assert_matches_sql, create_database

JOBS = [
    (landing.land_fixed_width, landing_sql.CLIENTS),
    (landing.land_json, landing_sql.LANDED_STAFF),
    (landing.convert_parquet_csv, landing_sql.FACTS_AS_CSV),
    (warehouse.dim_employee, warehouse_sql.DIM_EMPLOYEE),
    (warehouse.dim_client, warehouse_sql.DIM_CLIENT),
    (warehouse.dim_manufacturer, warehouse_sql.DIM_MANUFACTURER),
    (warehouse.dim_model, warehouse_sql.DIM_MODEL),
    (warehouse.dim_car, warehouse_sql.DIM_CAR),
    (warehouse.dim_car_composite_key, warehouse_sql.DIM_CAR_COMPOSITE_KEY),
    (warehouse.dim_operation, warehouse_sql.DIM_OPERATION),
    (warehouse.fact_order, warehouse_sql.FACT_ORDER),
    (warehouse.fact_order_many_to_one, warehouse_sql.FACT_ORDER_MANY_TO_ONE),
    (warehouse.flatten_orders, warehouse_sql.FLAT_ORDERS),
    (warehouse.build_normalized_store, warehouse_sql.NORMALIZED_TABLE_SIZES),
    (warehouse.car_register, warehouse_sql.NORMALIZED_CARS),
    (warehouse.current_owner_lookup, warehouse_sql.CURRENT_OWNERS),
    (warehouse.bridge_client_car, warehouse_sql.CLIENT_CARS),
    (warehouse.bridge_task_employee, warehouse_sql.TASK_EMPLOYEES),
    (indicators.enrich_indicators, indicators_sql.ENRICHED_FACTS),
    (indicators.publish_partitioned_facts, indicators_sql.PUBLISHED_YEARS),
    (indicators.report_cumulative, indicators_sql.CUMULATIVE_REPORT),
    (indicators.report_average, indicators_sql.AVERAGE_REPORT),
    (indicators.report_summary_pivot, indicators_sql.SUMMARY_REPORT),
    (indicators.report_summary_closing, indicators_sql.CLOSING_SUMMARY_REPORT),
    (indicators.report_comparison, indicators_sql.COMPARISON_REPORT),
    (indicators.report_all_indicators, indicators_sql.ALL_INDICATORS_REPORT),
    (indicators.report_as_of_history, indicators_sql.POINT_IN_TIME_TOTALS),
    (indicators.running_total_rows, indicators_sql.RUNNING_TOTALS),
    (indicators.pivot_all_indicators, indicators_sql.ALL_INDICATOR_CELLS),
    (indicators.pivot_listed_monthly, indicators_sql.MONTHLY_INDICATOR_PIVOT),
    (indicators.indicator_year_over_year, indicators_sql.YEAR_OVER_YEAR),
    (indicators.indicator_series_gaps, indicators_sql.SERIES_GAPS),
    (indicators.indicator_outliers, indicators_sql.OUTLIERS),
    (quality.dedupe_tasks, quality_sql.DEDUPED_TASKS),
    (quality.parse_prices, quality_sql.PRICE_READINGS),
    (quality.type_task_rows, quality_sql.TYPED_TASKS),
    (quality.find_resent_sheets, quality_sql.DUPLICATE_SHEETS),
    (quality.profile_task_columns, quality_sql.TASK_COLUMN_PROFILES),
    (quality.validate_client_lines, quality_sql.CLIENT_LINE_VIOLATIONS),
    (quality.infer_json_schema, quality_sql.STAFF_FIELD_TYPES),
    (quality.check_warehouse_keys, quality_sql.WAREHOUSE_KEY_PROFILES),
    (quality.unmatched_references, quality_sql.UNMATCHED_VALUES),
    (quality.reconcile_fact_totals, quality_sql.FACT_RECONCILIATION),
    (quality.unmapped_codes, quality_sql.UNMAPPED_CODES),
    (quality.revision_impact, quality_sql.REVISION_IMPACT),
    (quality.reporting_delays, quality_sql.REPORTING_DELAYS),
    (incremental.upsert_employees, incremental_sql.MERGED_EMPLOYEES),
    (incremental.client_history, incremental_sql.CLIENT_HISTORY),
    (incremental.replace_resent_sheets, incremental_sql.LATEST_SHEET_VERSIONS),
    (incremental.merge_indicator_revisions, incremental_sql.LATEST_REVISIONS),
    (incremental.refresh_report_late_rows, incremental_sql.REFRESHED_YEARLY_TOTALS),
    (analytics.revenue_rollup, analytics_sql.REVENUE_ROLLUP),
    (analytics.employee_workload, analytics_sql.EMPLOYEE_WORKLOAD),
    (analytics.client_spend, analytics_sql.CLIENT_SPEND),
    (analytics.repeat_repairs, analytics_sql.REPEAT_REPAIRS),
    (analytics.top_operations_per_model, analytics_sql.TOP_OPERATIONS),
    (analytics.operation_pairs, analytics_sql.OPERATION_PAIRS),
    (matching.client_households, matching_sql.HOUSEHOLDS),
    (matching.similar_clients, matching_sql.SIMILAR_CLIENTS),
    (matching.repair_mistyped_vins, matching_sql.VIN_SUGGESTIONS),
]

STEPS = [
    (warehouse.read_clients, landing_sql.CLIENTS),
    (formats.scan_json_array, landing_sql.RAW_STAFF),
    (indicators.read_facts, steps_sql.ALL_FACTS),
    (formats.sink_parquet, steps_sql.ALL_TASKS),
    (formats.sink_csv, steps_sql.CLIENT_LINES_AS_CSV),
    (formats.sink_json, steps_sql.ALL_EMPLOYEES),
    (formats.publish_tables, steps_sql.SHOP_RECORD_COUNTS),
    (rows.project, steps_sql.CAR_COLUMNS),
    (rows.rename_columns, steps_sql.EMPLOYEES_WITH_EXPORT_HEADERS),
    (rows.derive_columns, indicators_sql.NORMALIZED_FACTS),
    (rows.transform_if_present, steps_sql.PRICED_TASKS),
    (rows.cast_to_string, steps_sql.EMPLOYEES_AS_TEXT),
    (rows.map_columns, steps_sql.CLEANED_EMPLOYEES),
    (rows.filter_marker_lines, landing_sql.CLIENT_DATA_LINES),
    (rows.filter_equals, steps_sql.REVENUE_FACTS),
    (rows.filter_in, steps_sql.SUMMARY_FACTS),
    (rows.filter_year, steps_sql.COMPARISON_YEAR_FACTS),
    (lookups.join_cleaned_key, steps_sql.TASKS_WITH_SURNAME_MATCHES),
    (lookups.join_left, steps_sql.TASKS_WITH_PASSPORTS),
    (lookups.build_lookup, steps_sql.LAST_LINE_PER_PASSPORT),
    (lookups.decode_labels, steps_sql.FACT_ROAD_NAMES),
    (lookups.resolve_surrogate, steps_sql.TASK_OPERATION_IDS),
    (lookups.resolve_two_hop, steps_sql.TASK_CLIENT_IDS),
    (totals.distinct_first, steps_sql.FIRST_CAR_DESCRIPTIONS),
    (totals.group_sum, steps_sql.YEARLY_TOTALS),
    (totals.group_mean, steps_sql.YEARLY_MEANS),
    (totals.pivot_listed, steps_sql.COMPARISON_TOTALS),
    (totals.surrogate_key, steps_sql.NUMBERED_VINS),
    (totals.running_total_period, steps_sql.CUMULATIVE_TOTALS),
    (totals.sort_by_keys, steps_sql.YEARLY_TOTALS),
    (totals.fill_zero, steps_sql.ZERO_FILLED_TOTALS),
    (values.slice_chars, steps_sql.UNSTRIPPED_FIELDS),
    (values.strip_whitespace, steps_sql.STRIPPED_CODES),
    (values.drop_abbreviations, steps_sql.MASTER_SURNAMES),
    (values.split_full_name, steps_sql.NAME_PARTS),
    (values.first_digit_run, steps_sql.FIRST_DIGIT_RUNS),
    (values.keep_digits, steps_sql.PRICE_DIGITS),
    (values.to_number, steps_sql.PRICE_NUMBERS),
    (values.zero_pad, steps_sql.ROAD_CODES),
    (values.parse_timestamp, steps_sql.DAY_STARTS),
    (values.extract_year, steps_sql.FACT_YEARS),
    (values.format_with_unit, steps_sql.FORMATTED_FACTS),
]


@pytest.mark.parametrize(
    ("query", "sql"), JOBS, ids=[query.__name__ for query, _ in JOBS]
)
def test_job_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), create_database(data_dir), sql)


@pytest.mark.parametrize(
    "query",
    [
        landing.land_fixed_width,
        landing.land_json,
        warehouse.dim_client,
        warehouse.dim_car,
        warehouse.flatten_orders,
        indicators.enrich_indicators,
        indicators.report_cumulative,
        indicators.report_average,
        indicators.report_summary_pivot,
        indicators.report_comparison,
    ],
    ids=lambda query: query.__name__,
)
def test_main_job_matches_sql_on_atypical_data(spark, odd_dir, query):
    assert_matches_sql(
        query(spark, odd_dir), create_database(odd_dir), dict(JOBS)[query]
    )


@pytest.mark.parametrize(
    ("query", "sql"), STEPS, ids=[query.__name__ for query, _ in STEPS]
)
def test_step_matches_sql(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), create_database(awkward_dir), sql)


def test_every_reference_query_returns_rows_on_edge_case_data(awkward_dir):
    connection = create_database(awkward_dir)
    assert [
        q.__name__ for q, sql in JOBS + STEPS if not connection.execute(sql).fetchall()
    ] == []


def test_wide_pivots_match_sql(spark, awkward_dir):
    connection = create_database(awkward_dir)
    year_pivot_sql = (
        f"PIVOT ({steps_sql.YEARLY_TOTALS}) ON year USING coalesce(sum(fact), 0)"
    )
    assert_matches_sql(
        totals.pivot_discovered(spark, awkward_dir), connection, year_pivot_sql
    )
    label_pivot_sql = f"""
        PIVOT ({indicators_sql.COMPARISON_REPORT}) ON label IN ('Простой `1.5`', '200048')
        USING sum(fact) GROUP BY dor_name"""
    assert_matches_sql(
        rows.relabel_columns(spark, awkward_dir), connection, label_pivot_sql
    )


def test_strict_order_fact_fails_only_on_an_ambiguous_task(spark, awkward_dir):
    tasks, employees, clients = warehouse.read_shop_records(spark, awkward_dir)
    dims = warehouse.dim_client(spark, awkward_dir), warehouse.dim_operation(
        spark, awkward_dir
    )

    def run_strict(tasks_df):
        return fact_order_many_to_one(
            tasks_df, employees, clients, *dims, strict=True
        ).collect()

    assert len(run_strict(tasks.filter("vin = 'OVERHAUL'"))) == 70
    with pytest.raises(PySparkException, match="matches several employees or owners"):
        run_strict(tasks)
