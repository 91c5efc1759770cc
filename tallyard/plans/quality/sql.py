"""DuckDB reference queries that define the expected audit results over the source tables."""

from tallyard.functions.sql import WHITESPACE, day, hours, sum_money, price, stripped
from tallyard.plans.indicators.sql import (
    INDICATOR_NAMES,
    NAMED_FACTS,
    ROAD_NAMES,
    UNIT_SERIES_FACTS,
)
from tallyard.plans.landing.sql import CLIENTS, STAFF_OBJECTS
from tallyard.plans.warehouse import sql as warehouse
from tallyard.plans.warehouse.sql import MATCHED_TASKS, STAFF, TASKS

_TASK_COLUMNS = (
    "master, vin, operation, number_of_hours, price_of_repair, "
    "manufacture_year, manufacturer, model"
)

DEDUPED_TASKS = f"""
SELECT min(row_no) AS row_no, arg_min(workbook, row_no) AS workbook, sheet_name, {_TASK_COLUMNS},
       count(*) AS copies
FROM task_rows GROUP BY ALL"""

PRICE_READINGS = f"""
WITH texts AS (
    SELECT price_of_repair AS price_text, count(*) AS task_count
    FROM task_rows WHERE price_of_repair IS NOT NULL GROUP BY ALL)
SELECT *, TRY_CAST(regexp_extract(price_text, '[0-9]+') AS BIGINT) AS first_run,
       {price("price_text")} AS all_digits,
       TRY_CAST(replace(regexp_extract(regexp_replace(price_text, '{WHITESPACE}', '', 'g'),
                '^(-?[0-9]{{1,12}}([.,][0-9]{{1,2}})?)[^0-9]*$', 1), ',', '.')
                AS DECIMAL(14, 2)) AS amount,
       coalesce(first_run = all_digits AND first_run = amount, false) AS agree
FROM texts"""

TYPED_TASKS = f"""
WITH typed AS (
    SELECT *, {day("sheet_name")} AS task_date, {hours("number_of_hours")} AS hours,
           TRY_CAST(regexp_extract(manufacture_year, '^[0-9]{{4}}$') AS INT) AS year,
           {price("price_of_repair")} AS price
    FROM task_rows)
SELECT row_no, task_date, hours, year AS manufacture_year, price,
       concat_ws(',', CASE WHEN task_date IS NULL THEN 'date' END,
                 CASE WHEN number_of_hours IS NOT NULL AND hours IS NULL THEN 'hours' END,
                 CASE WHEN typed.manufacture_year IS NOT NULL AND year IS NULL THEN 'year' END,
                 CASE WHEN price_of_repair IS NOT NULL AND price IS NULL THEN 'price' END
       ) AS problems
FROM typed"""

DUPLICATE_SHEETS = f"""
WITH sheets AS (
    SELECT workbook, sheet_name, min(row_no) AS first_row, count(*) AS row_count,
           list_sort(list(to_json([{_TASK_COLUMNS}])::VARCHAR)) AS content
    FROM task_rows GROUP BY workbook, sheet_name)
SELECT workbook, sheet_name,
       arg_min(workbook, first_row) OVER (PARTITION BY sheet_name, content) AS original_workbook,
       row_count
FROM sheets QUALIFY workbook <> original_workbook"""

TASK_COLUMN_PROFILES = " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (v <> {stripped("v")}), 0)::BIGINT AS padded_count,
       count(v) AS distinct_count, max(length(v))::INT AS max_length,
       first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM (SELECT {column} AS v, count(*) AS n FROM task_rows GROUP BY v)"""
    for column in f"workbook, sheet_name, {_TASK_COLUMNS}".split(", ")
)

CLIENT_LINE_VIOLATIONS = f"""
WITH c AS (FROM ({CLIENTS}) JOIN client_lines USING (line_no))
SELECT line_no, 'length' AS rule, file_name, length(line_text)::VARCHAR AS found
FROM c WHERE length(line_text) <> 69
UNION ALL SELECT line_no, 'name', file_name, full_client_name FROM c
WHERE len(string_split(full_client_name, ' ')) <> 3 OR contains(full_client_name, '  ')
UNION ALL SELECT line_no, 'passport', file_name, passport FROM c WHERE passport !~ '^[0-9]{{10}}$'
UNION ALL SELECT line_no, 'license', file_name, license FROM c WHERE license !~ '^[0-9]{{6}}$'
UNION ALL SELECT line_no, 'vin', file_name, vin FROM c WHERE vin !~ '^[A-Z0-9]{{17}}$'"""

STAFF_FIELD_TYPES = f"""
SELECT field,
       CASE json_type(element, '/' || field)
            WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
            WHEN 'VARCHAR' THEN 'string' ELSE lower(json_type(element, '/' || field))
       END AS json_type,
       count(*) AS record_count, count(DISTINCT file_no) AS file_count,
       min(file_no) AS first_file_no
FROM (SELECT *, unnest(json_keys(element)) AS field FROM ({STAFF_OBJECTS}))
GROUP BY ALL"""

WAREHOUSE_KEY_PROFILES = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (whole AND n > 1) AS repeated_keys,
       coalesce(sum(n - 1) FILTER (whole), 0)::BIGINT AS surplus_rows,
       coalesce(max(n) FILTER (whole), 0) AS max_rows_per_key
FROM (SELECT {" AND ".join(f"{column} IS NOT NULL" for column in key)} AS whole, count(*) AS n
      FROM ({table}) GROUP BY {", ".join(key)})"""
    for name, table, key in (
        ("dim_employee", warehouse.DIM_EMPLOYEE, ["emp_num"]),
        ("dim_client", warehouse.DIM_CLIENT, ["passport"]),
        ("dim_model", warehouse.DIM_MODEL, ["name"]),
        ("dim_car", warehouse.DIM_CAR, ["vin"]),
        (
            "fact_order",
            warehouse.FACT_ORDER,
            ["client_id", "operation_id", "emp_num", "vin"],
        ),
    )
)

UNMATCHED_VALUES = f"""
SELECT 'master' AS kind, surname AS value, count(*) AS task_count, min(row_no) AS first_row_no
FROM ({TASKS}) ANTI JOIN ({STAFF}) ON surname = last_name WHERE surname IS NOT NULL GROUP BY surname
UNION ALL
SELECT 'vin', vin, count(*), min(row_no)
FROM task_rows ANTI JOIN ({CLIENTS}) USING (vin) WHERE vin IS NOT NULL GROUP BY vin"""

FACT_RECONCILIATION = f"""
SELECT date, count(*) AS task_count, {sum_money("price")} AS task_total,
       sum(n)::BIGINT AS fact_count, {sum_money("price::HUGEINT * n")} AS fact_total,
       count(*) FILTER (n > 1) AS multiplied_tasks
FROM (SELECT row_no, date, price, count(*) AS n FROM ({MATCHED_TASKS}) GROUP BY ALL)
GROUP BY date"""

UNMAPPED_CODES = f"""
WITH f AS ({NAMED_FACTS})
SELECT 'road' AS dictionary, printf('%03d', dor_id) AS code,
       if(dor_id IN (SELECT dor_id FROM ({ROAD_NAMES})), 'unnamed', 'absent') AS reason,
       count(*) AS row_count, coalesce(sum(fact), 0) AS fact_total
FROM f WHERE dor_id IS NOT NULL AND dor_name IS NULL GROUP BY dor_id
UNION ALL
SELECT 'indicator', var_id,
       if(var_id IN (SELECT var_id FROM ({INDICATOR_NAMES})), 'unnamed', 'absent'),
       count(*), coalesce(sum(fact), 0)
FROM f WHERE var_id IS NOT NULL AND var_name IS NULL GROUP BY var_id"""

REVISION_IMPACT = f"""
SELECT var_id, operiod, year, count(*) AS row_count,
       count(*) FILTER (row_no < latest) AS superseded_count,
       coalesce(sum(fact), 0) AS reported_total,
       coalesce(sum(fact) FILTER (row_no = latest), 0) AS revised_total
FROM (SELECT *, max(row_no) OVER (PARTITION BY unit_id, var_id, operiod, fact_date) AS latest
      FROM ({UNIT_SERIES_FACTS}) WHERE fact_date IS NOT NULL)
GROUP BY var_id, operiod, year"""

REPORTING_DELAYS = """
SELECT dor_id, year(fact_date)::INT AS year, count(*) AS row_count,
       count(*) FILTER (delay > 15) AS late_count, avg(delay) AS average_delay_days,
       max(delay)::INT AS longest_delay_days
FROM (SELECT *, loaded_at::DATE - last_day(fact_date) AS delay FROM indicator_facts)
WHERE dor_id IS NOT NULL AND delay IS NOT NULL
GROUP BY dor_id, year"""
