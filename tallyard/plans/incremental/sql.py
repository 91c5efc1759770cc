"""DuckDB reference queries that fully recompute the results of the incremental jobs."""

from tallyard.functions.sql import clean_name
from tallyard.plans.indicators.sql import ROAD_SERIES_FACTS, UNIT_SERIES_FACTS
from tallyard.plans.landing.sql import CLIENTS, RAW_STAFF
from tallyard.plans.warehouse.sql import DIM_EMPLOYEE

MERGED_EMPLOYEES = f"""
WITH stored AS ({DIM_EMPLOYEE}),
latest AS (
    SELECT emp_num, {clean_name("last_name")} AS last_name, {clean_name("first_name")} AS first_name,
           {clean_name("second_name")} AS patronymic, coeff
    FROM ({RAW_STAFF}) WHERE emp_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_num ORDER BY file_no DESC, element_no DESC) = 1)
SELECT *,
       CASE (SELECT count(*) FROM stored WHERE stored.emp_num = latest.emp_num)
            WHEN 0 THEN 'inserted'
            WHEN 1 THEN if(emp_num IN (SELECT emp_num FROM (FROM stored INTERSECT FROM latest)),
                           'unchanged', 'updated')
            ELSE 'updated' END AS action
FROM latest
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN latest USING (emp_num)"""

CLIENT_HISTORY = f"""
WITH starts AS (
    FROM ({CLIENTS}) WHERE passport <> ''
    QUALIFY lag([full_client_name, license]) OVER (PARTITION BY passport ORDER BY line_no)
            IS DISTINCT FROM [full_client_name, license])
SELECT passport, (row_number() OVER lines)::INT AS version_no, full_client_name, license,
       line_no AS from_line_no, lead(line_no) OVER lines AS to_line_no,
       lead(line_no) OVER lines IS NULL AS is_current
FROM starts WINDOW lines AS (PARTITION BY passport ORDER BY line_no)"""

LATEST_REVISIONS = f"""
SELECT unit_id, var_id, operiod, fact_date, row_no, dor_id, fact
FROM ({UNIT_SERIES_FACTS}) WHERE fact_date IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY unit_id, var_id, operiod, fact_date)"""

REFRESHED_YEARLY_TOTALS = f"""
WITH yearly AS (
    SELECT var_id, operiod, dor_id, year, coalesce(sum(fact), 0) AS fact,
           coalesce(sum(fact) FILTER (NOT is_new), 0) AS old_fact,
           bool_or(is_new) AS has_new, bool_or(NOT is_new) AS has_old
    FROM (SELECT *, coalesce(loaded_at >= TIMESTAMP '2005-07-01', false) AS is_new
          FROM ({ROAD_SERIES_FACTS}))
    GROUP BY var_id, operiod, dor_id, year)
SELECT var_id, operiod, dor_id, year, fact, sum(fact) OVER so_far AS cumulative_sum,
       CASE WHEN has_old THEN sum(old_fact) OVER so_far END AS previous_cumulative_sum
FROM yearly
WINDOW so_far AS (PARTITION BY var_id, operiod, dor_id ORDER BY year)
QUALIFY bool_or(has_new) OVER so_far"""

LATEST_SHEET_VERSIONS = r"""
FROM task_rows
QUALIFY workbook = arg_max(workbook, row_no) OVER (
    PARTITION BY regexp_replace(workbook, '_v[0-9]+\.xlsx$', '.xlsx'), sheet_name)"""
