"""DuckDB reference queries for the repair-shop analytics, run against the base tables."""

from tallyard.functions.sql import day, hours, sum_money, sheet_month
from tallyard.plans.landing.sql import CLIENTS
from tallyard.plans.warehouse.sql import STAFF, TASKS

DATED_TASKS = (
    f"SELECT *, {day('date')} AS day, {sheet_month('date')} AS month FROM ({TASKS})"
)

_KNOWN_CAR_TASKS = (
    f"FROM ({DATED_TASKS}) WHERE vin <> repeat('0', 17) AND operation IS NOT NULL"
)

REVENUE_ROLLUP = f"""
SELECT CASE grouping(month, manufacturer, model)
            WHEN 0 THEN 'model' WHEN 1 THEN 'manufacturer' WHEN 3 THEN 'month' ELSE 'all'
       END AS level,
       month, manufacturer, model, count(*) AS task_count, count(DISTINCT vin) AS car_count,
       {sum_money("price")} AS revenue
FROM ({DATED_TASKS}) GROUP BY ROLLUP (month, manufacturer, model)"""

EMPLOYEE_WORKLOAD = f"""
WITH assigned AS (
    SELECT *, count(*) OVER (PARTITION BY row_no) > 1 AS shared
    FROM ({DATED_TASKS})
    JOIN (SELECT DISTINCT emp_num, last_name FROM ({STAFF})) ON surname = last_name
    WHERE emp_num IS NOT NULL AND surname <> '')
SELECT emp_num, month, count(*) AS task_count, count(*) FILTER (shared) AS shared_count,
       coalesce(sum({hours("number_of_hours")}), 0)::DECIMAL(18, 2) AS hours,
       {sum_money("price")} AS revenue
FROM assigned GROUP BY emp_num, month"""

CLIENT_SPEND = f"""
SELECT passport, count(DISTINCT vin) AS car_count, count(row_no) AS task_count,
       count(DISTINCT (vin, day)) FILTER (day IS NOT NULL) AS visit_count,
       {sum_money("price")} AS spend, min(day) AS first_day, max(day) AS last_day
FROM (SELECT DISTINCT passport, nullif(vin, '') AS vin FROM ({CLIENTS}) WHERE passport <> '')
LEFT JOIN ({DATED_TASKS}) USING (vin)
GROUP BY passport"""

REPEAT_REPAIRS = f"""
WITH repairs AS (
    SELECT min(row_no) AS row_no, vin, operation, day
    FROM ({_KNOWN_CAR_TASKS}) WHERE day IS NOT NULL GROUP BY ALL)
SELECT r.*, max(e.day) AS previous_day, min(r.day - e.day)::INT AS gap_days
FROM repairs r JOIN repairs e
  ON r.vin = e.vin AND r.operation = e.operation AND r.day - e.day BETWEEN 1 AND 30
GROUP BY r.row_no, r.vin, r.operation, r.day"""

TOP_OPERATIONS = f"""
WITH counted AS (
    SELECT manufacturer, model, operation, count(*) AS task_count,
           median(price::DOUBLE) AS median_price
    FROM ({TASKS}) WHERE manufacturer IS NOT NULL AND model IS NOT NULL AND operation IS NOT NULL
    GROUP BY ALL)
SELECT manufacturer, model,
       (row_number() OVER (car ORDER BY task_count DESC, operation))::INT AS rank,
       operation, task_count, task_count / sum(task_count) OVER car AS share, median_price
FROM counted WINDOW car AS (PARTITION BY manufacturer, model) QUALIFY rank <= 5"""

OPERATION_PAIRS = f"""
WITH done AS (
    SELECT *, count(*) OVER (PARTITION BY operation) AS visits
    FROM (SELECT DISTINCT vin, sheet_name, operation FROM ({_KNOWN_CAR_TASKS})))
SELECT a.operation AS operation_a, b.operation AS operation_b, count(*) AS visit_count,
       a.visits AS visits_a, b.visits AS visits_b,
       count(*) * (SELECT count(DISTINCT (vin, sheet_name)) FROM done)
                / (a.visits * b.visits) AS lift
FROM done a JOIN done b USING (vin, sheet_name)
WHERE a.operation < b.operation
GROUP BY a.operation, b.operation, a.visits, b.visits"""
