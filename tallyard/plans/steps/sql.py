"""DuckDB SQL equivalents of the individual steps, written against the base tables."""

from tallyard.functions.sql import (
    clean_name,
    day,
    split_name,
    price,
    stripped,
    format_with_unit,
)
from tallyard.plans.indicators.sql import NAMED_FACTS, NORMALIZED_FACTS
from tallyard.plans.landing.sql import CLIENTS
from tallyard.plans.warehouse.sql import (
    DIM_EMPLOYEE,
    DIM_OPERATION,
    OWNERS,
    STAFF,
    TASKS,
)

ALL_FACTS = "SELECT * FROM indicator_facts"
ALL_TASKS = "SELECT * FROM task_rows"
ALL_EMPLOYEES = "SELECT * FROM employees"

CLIENT_LINES_AS_CSV = (
    "SELECT line_no, nullif(COLUMNS(* EXCLUDE (line_no)), '') FROM client_lines"
)

SHOP_RECORD_COUNTS = f"""
SELECT 'tasks' AS table_name, count(*) AS row_count FROM task_rows
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'clients', count(*) FROM ({CLIENTS})"""

CAR_COLUMNS = "SELECT row_no, vin, manufacturer, model, manufacture_year FROM task_rows"

EMPLOYEES_WITH_EXPORT_HEADERS = f"""
SELECT emp_num, last_name AS "фамилия", first_name AS "имя", patronymic AS "отчество",
       coeff AS "коэффициент"
FROM ({DIM_EMPLOYEE})"""

PRICED_TASKS = (
    f"SELECT * REPLACE ({price('price_of_repair')} AS price_of_repair) FROM task_rows"
)

CLEANED_EMPLOYEES = f"SELECT * RENAME (patronymic AS second_name) FROM ({STAFF})"

EMPLOYEES_AS_TEXT = "SELECT COLUMNS(*)::VARCHAR FROM employees"

REVENUE_FACTS = (
    f"SELECT * FROM ({NORMALIZED_FACTS}) WHERE operiod = 'H' AND var_id = '4110'"
)

SUMMARY_FACTS = (
    f"SELECT * FROM ({NORMALIZED_FACTS}) WHERE var_id IN ('17050', '17070', '17090')"
)

COMPARISON_YEAR_FACTS = f"SELECT * FROM ({NORMALIZED_FACTS}) WHERE year = 2003"

TASKS_WITH_SURNAME_MATCHES = f"""
SELECT row_no, surname, emp_num
FROM ({TASKS}) LEFT JOIN ({STAFF}) ON surname IS NOT DISTINCT FROM last_name"""

TASKS_WITH_PASSPORTS = f"""
SELECT row_no, vin, passport FROM task_rows LEFT JOIN ({CLIENTS}) USING (vin)"""

LAST_LINE_PER_PASSPORT = f"""
SELECT passport, full_client_name, license FROM ({CLIENTS})
QUALIFY line_no = max(line_no) OVER (PARTITION BY passport)"""

FACT_ROAD_NAMES = f"SELECT row_no, dor_id, dor_name FROM ({NAMED_FACTS})"

TASK_OPERATION_IDS = f"""
SELECT row_no, id AS operation_id
FROM task_rows JOIN ({DIM_OPERATION}) ON operation IS NOT DISTINCT FROM name"""

TASK_CLIENT_IDS = (
    f"SELECT row_no, vin, client_id FROM task_rows LEFT JOIN ({OWNERS}) USING (vin)"
)

FIRST_CAR_DESCRIPTIONS = """
SELECT vin, manufacture_year, model, min(row_no) AS row_no FROM task_rows GROUP BY ALL"""

NUMBERED_VINS = """
SELECT row_number() OVER (ORDER BY min(row_no)) AS id, vin FROM task_rows GROUP BY vin"""

YEARLY_TOTALS = f"""
SELECT var_id, dor_id, year, coalesce(sum(fact), 0) AS fact
FROM ({NORMALIZED_FACTS}) WHERE var_id IS NOT NULL AND dor_id IS NOT NULL AND year IS NOT NULL
GROUP BY ALL"""

YEARLY_MEANS = f"""
SELECT var_id, year, avg(fact) AS average_fact
FROM ({NORMALIZED_FACTS}) WHERE var_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL"""

CUMULATIVE_TOTALS = f"""
SELECT *, sum(fact) OVER (PARTITION BY var_id, dor_id ORDER BY year) AS cumulative_sum
FROM ({YEARLY_TOTALS})"""

COMPARISON_TOTALS = f"""
SELECT dor_id, year, coalesce(sum(fact) FILTER (var_id = '200047'), 0) AS "200047",
       coalesce(sum(fact) FILTER (var_id = '200048'), 0) AS "200048"
FROM ({YEARLY_TOTALS}) WHERE var_id IN ('200047', '200048') GROUP BY dor_id, year"""

ZERO_FILLED_TOTALS = f"""
WITH totals AS ({YEARLY_TOTALS})
SELECT var_id, dor_id, year, coalesce(fact, 0) AS fact
FROM (SELECT *, unnest((SELECT list(DISTINCT year) FROM totals)) AS year
      FROM (SELECT DISTINCT var_id, dor_id FROM totals))
LEFT JOIN totals USING (var_id, dor_id, year)"""

UNSTRIPPED_FIELDS = """
SELECT line_no, substr(line_text, 1, 34) AS full_client_name, substr(line_text, 35, 10) AS passport,
       substr(line_text, 45, 6) AS license, substr(line_text, 53, 17) AS vin
FROM client_lines"""

STRIPPED_CODES = (
    f"SELECT row_no, var_id, {stripped('var_id')} AS stripped FROM indicator_facts"
)

MASTER_SURNAMES = (
    f"SELECT row_no, master, {clean_name('master')} AS surname FROM task_rows"
)

NAME_PARTS = f"SELECT line_no, full_client_name, {split_name('full_client_name')} FROM ({CLIENTS})"

FIRST_DIGIT_RUNS = """
SELECT row_no, price_of_repair, nullif(regexp_extract(price_of_repair, '[0-9]+'), '') AS digits
FROM task_rows"""

PRICE_DIGITS = """
SELECT row_no, price_of_repair, regexp_replace(price_of_repair, '[^0-9]', '', 'g') AS digits
FROM task_rows"""

PRICE_NUMBERS = f"SELECT *, TRY_CAST(digits AS BIGINT) AS price FROM ({PRICE_DIGITS})"

ROAD_CODES = (
    "SELECT row_no, dor_id, printf('%03d', dor_id) AS code FROM indicator_facts"
)

DAY_STARTS = f"""
SELECT row_no, sheet_name, ({day("sheet_name")})::TIMESTAMP AS day_start FROM task_rows"""

FACT_YEARS = f"SELECT row_no, fact_date, year FROM ({NORMALIZED_FACTS})"

FORMATTED_FACTS = f"""
SELECT row_no, fact, {format_with_unit("fact", "ед.")} AS formatted_value FROM ({NORMALIZED_FACTS})"""
