"""DuckDB reference queries that compute the warehouse jobs' results from the source tables."""

from tallyard.functions.sql import clean_name, split_name, price, words
from tallyard.plans.landing.sql import CLIENTS

TASKS = f"""
SELECT *, {clean_name("master")} AS surname, sheet_name AS date, number_of_hours AS hours,
       {price("price_of_repair")} AS price
FROM task_rows"""

STAFF = f"""
SELECT emp_num, {clean_name("last_name")} AS last_name, {clean_name("first_name")} AS first_name,
       {clean_name("second_name")} AS patronymic, coeff
FROM employees"""

DIM_EMPLOYEE = f"SELECT DISTINCT * FROM ({STAFF})"

CLIENT_MEMBERS = f"""
SELECT min(line_no) AS first_line_no, passport, license, last_name, first_name, patronymic
FROM (SELECT *, {split_name("full_client_name")} FROM ({CLIENTS}))
GROUP BY ALL"""

DIM_CLIENT = f"""
SELECT row_number() OVER (ORDER BY first_line_no) AS id, * EXCLUDE (first_line_no)
FROM ({CLIENT_MEMBERS})"""

DIM_MANUFACTURER = """
SELECT manufacturer AS name, row_number() OVER (ORDER BY min(row_no)) AS id
FROM task_rows GROUP BY manufacturer"""

DIM_OPERATION = """
SELECT operation AS name, row_number() OVER (ORDER BY min(row_no)) AS id
FROM task_rows GROUP BY operation"""

_MODEL_IDS = """
SELECT *, max(id) OVER (PARTITION BY model) AS last_id
FROM (SELECT model, manufacturer, row_number() OVER (ORDER BY min(row_no)) AS id
      FROM task_rows GROUP BY model, manufacturer)"""

DIM_MODEL = f"""
SELECT m.id, m.model AS name, p.id AS manufacturer_id
FROM ({_MODEL_IDS}) m
JOIN ({DIM_MANUFACTURER}) p ON m.manufacturer IS NOT DISTINCT FROM p.name"""

_TASK_CARS = f"""
SELECT sheet_name AS date, vin, manufacture_year, id, last_id
FROM task_rows t JOIN ({_MODEL_IDS}) m
  ON t.model IS NOT DISTINCT FROM m.model AND t.manufacturer IS NOT DISTINCT FROM m.manufacturer"""

DIM_CAR = (
    f"SELECT DISTINCT vin, manufacture_year, last_id AS model_id FROM ({_TASK_CARS})"
)

DIM_CAR_COMPOSITE_KEY = f"""
SELECT DISTINCT vin, manufacture_year, id AS model_id, last_id AS name_only_model_id
FROM ({_TASK_CARS})"""

OWNERS = f"""
SELECT vin, passport, client_id
FROM ({CLIENTS})
JOIN (SELECT passport, max(id) AS client_id FROM ({DIM_CLIENT}) GROUP BY passport)
USING (passport)"""

MATCHED_TASKS = f"""
SELECT t.row_no, o.client_id, t.operation, e.emp_num, t.vin, t.date, t.hours, t.price
FROM ({TASKS}) t
LEFT JOIN ({STAFF}) e ON t.surname IS NOT DISTINCT FROM e.last_name
LEFT JOIN ({OWNERS}) o ON t.vin = o.vin"""

FACT_ORDER = f"""
SELECT client_id, p.id AS operation_id, emp_num, vin, date, hours, price
FROM ({MATCHED_TASKS}) t JOIN ({DIM_OPERATION}) p ON t.operation IS NOT DISTINCT FROM p.name"""

FACT_ORDER_MANY_TO_ONE = f"""
SELECT row_no, CASE WHEN o.n = 1 THEN o.client_id END AS client_id, p.id AS operation_id,
       CASE WHEN e.n = 1 THEN e.emp_num END AS emp_num, t.vin, date, hours, price,
       coalesce(e.n, 0) AS employee_matches, coalesce(o.n, 0) AS owner_matches
FROM ({TASKS}) t
JOIN ({DIM_OPERATION}) p ON t.operation IS NOT DISTINCT FROM p.name
LEFT JOIN (SELECT last_name, count(DISTINCT emp_num) AS n, max(emp_num) AS emp_num
           FROM ({STAFF}) WHERE last_name <> '' GROUP BY last_name) e ON t.surname = e.last_name
LEFT JOIN (SELECT vin, count(DISTINCT passport) AS n, max(client_id) AS client_id
           FROM ({OWNERS}) WHERE vin <> '' AND passport <> '' GROUP BY vin) o ON t.vin = o.vin"""

FLAT_ORDERS = f"""
SELECT f.date, f.vin, f.emp_num, f.hours, f.price, c.passport, c.last_name AS client_last_name,
       o.name AS operation, e.last_name AS employee_last_name, e.coeff,
       m.name AS model, p.name AS manufacturer
FROM ({FACT_ORDER}) f
LEFT JOIN ({DIM_CLIENT}) c ON f.client_id = c.id
LEFT JOIN ({DIM_OPERATION}) o ON f.operation_id = o.id
LEFT JOIN (FROM ({DIM_EMPLOYEE}) QUALIFY count(*) OVER (PARTITION BY emp_num) = 1) e
       ON f.emp_num = e.emp_num
LEFT JOIN (SELECT vin, max(model_id) AS model_id FROM ({DIM_CAR})
           GROUP BY vin HAVING count(DISTINCT model_id) = 1) v ON f.vin = v.vin
LEFT JOIN ({DIM_MODEL}) m ON v.model_id = m.id
LEFT JOIN ({DIM_MANUFACTURER}) p ON m.manufacturer_id = p.id"""

EXPORTED_SHEET_SIZES = f"""
WITH f AS ({FACT_ORDER}),
cars AS (SELECT DISTINCT date, vin, manufacture_year, last_id FROM ({_TASK_CARS})),
models AS (SELECT DISTINCT date, m.* FROM cars JOIN ({DIM_MODEL}) m ON last_id = m.id)
SELECT date, 1 AS sheet_no, count(e.emp_num) AS row_count
FROM (SELECT DISTINCT date, emp_num FROM f) d LEFT JOIN ({DIM_EMPLOYEE}) e ON d.emp_num = e.emp_num
GROUP BY date
UNION ALL SELECT date, 2, count(DISTINCT client_id) FROM f GROUP BY date
UNION ALL SELECT date, 3, count(DISTINCT manufacturer_id) FROM models GROUP BY date
UNION ALL SELECT date, 4, count(*) FROM models GROUP BY date
UNION ALL SELECT date, 5, count(*) FROM cars GROUP BY date
UNION ALL SELECT date, 6, count(DISTINCT operation_id) FROM f GROUP BY date
UNION ALL SELECT date, 7, count(*) FROM f GROUP BY date"""

NORMALIZED_CARS = f"""
SELECT vin, arg_max(manufacturer, row_no) AS manufacturer, arg_max(model, row_no) AS model,
       arg_max(manufacture_year, row_no) AS manufacture_year, count(row_no) AS task_count,
       greatest(count(DISTINCT manufacturer), count(DISTINCT model),
                count(DISTINCT manufacture_year)) > 1 AS conflicting
FROM (SELECT vin FROM ({CLIENTS}) UNION SELECT vin FROM task_rows) LEFT JOIN task_rows USING (vin)
WHERE vin <> ''
GROUP BY vin"""

CURRENT_OWNERS = f"""
SELECT vin, full_client_name, passport, license, line_no, count(*) OVER car AS line_count,
       count(DISTINCT nullif(passport, '')) OVER car AS owner_count
FROM ({CLIENTS})
WHERE vin <> ''
WINDOW car AS (PARTITION BY vin)
QUALIFY line_no = max(line_no) OVER car"""

CLIENT_CARS = f"""
WITH c AS (FROM ({CLIENTS}) WHERE passport <> '')
SELECT client_id, vin, passport, min(line_no) AS first_line_no
FROM c JOIN (SELECT passport, row_number() OVER (ORDER BY min(line_no)) AS client_id
             FROM c GROUP BY passport) USING (passport)
WHERE vin <> ''
GROUP BY ALL"""

TASK_EMPLOYEES = f"""
WITH candidates AS (
    SELECT row_no AS task_id, emp_num,
           coalesce(starts_with(first_name, substr(
               list_filter({words("master")}, lambda w: contains(w, '.'))[1], 1, 1)), false) AS fits
    FROM ({TASKS}) JOIN ({STAFF}) ON surname = last_name
    WHERE emp_num IS NOT NULL AND surname <> '')
SELECT DISTINCT task_id, emp_num, fits AS by_initial
FROM candidates
QUALIFY fits = bool_or(fits) OVER (PARTITION BY task_id)"""

NORMALIZED_TABLE_SIZES = f"""
SELECT 'tasks' AS table_name, count(*) AS row_count FROM task_rows
UNION ALL SELECT 'clients', count(DISTINCT nullif(passport, '')) FROM ({CLIENTS})
UNION ALL SELECT 'employees', count(DISTINCT emp_num) FROM employees
UNION ALL SELECT 'cars', count(*) FROM ({NORMALIZED_CARS})
UNION ALL SELECT 'client_cars', count(*) FROM ({CLIENT_CARS})
UNION ALL SELECT 'task_employees', count(*) FROM ({TASK_EMPLOYEES})"""
