"""DuckDB reference queries that compute the indicator jobs' results from the source tables."""

from tallyard.functions.sql import stripped, format_with_unit

ROAD_NAMES = """
SELECT dor_id, dor_name FROM roads WHERE dor_id IS NOT NULL
QUALIFY record_no = max(record_no) OVER (PARTITION BY dor_id)"""

INDICATOR_NAMES = f"""
SELECT var_id, var_name
FROM (SELECT record_no, {stripped("var_id")} AS var_id, {stripped("var_name")} AS var_name
      FROM indicators)
WHERE var_id IS NOT NULL
QUALIFY record_no = max(record_no) OVER (PARTITION BY var_id)"""

NORMALIZED_FACTS = f"""
SELECT * REPLACE ({stripped("var_id")} AS var_id, CASE WHEN NOT isnan(fact) THEN fact END AS fact),
       year(fact_date)::INT AS year
FROM indicator_facts"""

NAMED_FACTS = f"""
SELECT *, strftime(fact_date, '%Y-%m') AS month
FROM ({NORMALIZED_FACTS})
LEFT JOIN ({ROAD_NAMES}) USING (dor_id)
LEFT JOIN ({INDICATOR_NAMES}) USING (var_id)"""

ROAD_SERIES_FACTS = f"""
FROM ({NAMED_FACTS})
WHERE var_id IS NOT NULL AND operiod IS NOT NULL AND dor_id IS NOT NULL AND year IS NOT NULL"""

UNIT_SERIES_FACTS = f"""
FROM ({NAMED_FACTS}) WHERE unit_id IS NOT NULL AND var_id IS NOT NULL AND operiod IS NOT NULL"""

ENRICHED_FACTS = f"""
SELECT row_no, fact_date, printf('%03d', dor_id) AS dor_id, var_id, operiod, fact,
       dor_name, var_name, year
FROM ({NAMED_FACTS})"""

PUBLISHED_YEARS = f"""
SELECT year, count(*) AS row_count, count(dor_name || var_name) AS named_count,
       coalesce(sum(fact), 0) AS fact_total
FROM ({NAMED_FACTS}) GROUP BY year"""

_REVENUE_FACTS = f"""
FROM ({NAMED_FACTS}) WHERE operiod = 'H' AND var_id = '4110' AND year IS NOT NULL"""

CUMULATIVE_REPORT = f"""
SELECT *, {format_with_unit("cumulative_sum", "₽")} AS formatted_value
FROM (SELECT *, sum(fact) OVER (PARTITION BY dor_name ORDER BY year) AS cumulative_sum
      FROM (SELECT year, dor_name, coalesce(sum(fact), 0) AS fact
            FROM ({_REVENUE_FACTS}) WHERE dor_name IS NOT NULL GROUP BY ALL))"""

AVERAGE_REPORT = (
    f"SELECT year, avg(fact) AS average_fact FROM ({_REVENUE_FACTS}) GROUP BY year"
)

_SUMMARY_FACTS = f"""
SELECT *, CASE WHEN fact IS NOT NULL AND dor_name IS NOT NULL
               THEN sum(fact) OVER (PARTITION BY var_id, dor_name ORDER BY row_no)
          END AS cumulative_sum
FROM ({NAMED_FACTS}) WHERE operiod = 'H' AND var_id IN ('17050', '17070', '17090')"""

RUNNING_TOTALS = f"""
SELECT row_no, var_id, dor_name, fact, cumulative_sum,
       {format_with_unit("cumulative_sum", "ед.")} AS formatted_value
FROM ({_SUMMARY_FACTS})"""

_SUMMARY_CELLS = f"""
WITH kept AS (FROM ({_SUMMARY_FACTS})
              WHERE year IS NOT NULL AND dor_name IS NOT NULL AND var_name IS NOT NULL),
grid AS (SELECT dor_name, var_name, unnest((SELECT list(DISTINCT year) FROM kept)) AS year
         FROM (SELECT DISTINCT dor_name, var_name FROM kept))
SELECT dor_name, var_name, year, coalesce(sum(cumulative_sum), 0) AS total,
       coalesce(sum(fact), 0) AS fact
FROM grid LEFT JOIN kept USING (dor_name, var_name, year)
GROUP BY ALL"""

SUMMARY_REPORT = f"SELECT * EXCLUDE (fact) FROM ({_SUMMARY_CELLS})"

CLOSING_SUMMARY_REPORT = f"""
SELECT dor_name, var_name, year,
       sum(fact) OVER (PARTITION BY dor_name, var_name ORDER BY year) AS closing_total
FROM ({_SUMMARY_CELLS})"""

COMPARISON_REPORT = f"""
WITH kept AS (
    SELECT dor_name, var_id, fact FROM ({NAMED_FACTS})
    WHERE operiod = 'P' AND var_id IN ('200047', '200048') AND year = 2003
      AND dor_name IS NOT NULL),
grid AS (SELECT dor_name, unnest(['200047', '200048']) AS var_id
         FROM (SELECT DISTINCT dor_name FROM kept))
SELECT dor_name, var_id, coalesce(var_name, var_id) AS label, coalesce(sum(fact), 0) AS fact
FROM grid LEFT JOIN kept USING (dor_name, var_id) LEFT JOIN ({INDICATOR_NAMES}) USING (var_id)
GROUP BY ALL"""

ALL_INDICATORS_REPORT = f"""
WITH used AS (
    SELECT *, avg(fact) OVER (PARTITION BY var_id, operiod, year) AS average_fact
    FROM ({NAMED_FACTS}) WHERE var_id IS NOT NULL AND operiod IS NOT NULL AND year IS NOT NULL),
yearly AS (
    SELECT var_id, operiod, dor_name, year, var_name, coalesce(sum(fact), 0) AS fact,
           max(average_fact) AS average_fact
    FROM used WHERE dor_name IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (average_fact),
       sum(fact) OVER (PARTITION BY var_id, operiod, dor_name ORDER BY year) AS cumulative_sum,
       average_fact
FROM yearly"""

ALL_INDICATOR_CELLS = f"""
WITH used AS (SELECT dor_id, year, var_id, var_name, fact FROM ({ROAD_SERIES_FACTS})
              WHERE operiod = 'H'),
codes AS (SELECT var_id, row_number() OVER (ORDER BY var_id)::INT AS column_no,
                 coalesce(max(var_name), var_id) AS label
          FROM used GROUP BY var_id),
grid AS (SELECT dor_id, year, unnest((SELECT list(var_id) FROM codes)) AS var_id
         FROM (SELECT DISTINCT dor_id, year FROM used))
SELECT dor_id, year, var_id, column_no, label, coalesce(sum(fact), 0) AS fact
FROM grid JOIN codes USING (var_id) LEFT JOIN used USING (dor_id, year, var_id)
GROUP BY ALL"""

_PIVOT_CODES = ("4110", "17050", "17070", "17090", "200047", "200048")
_PIVOT_SUMS = ", ".join(
    f"coalesce(sum(fact) FILTER (var_id = '{code}'), 0) AS fact_{code}"
    for code in _PIVOT_CODES
)

MONTHLY_INDICATOR_PIVOT = f"""
SELECT dor_id, operiod, month, {_PIVOT_SUMS}
FROM ({ROAD_SERIES_FACTS}) WHERE var_id IN {_PIVOT_CODES}
GROUP BY dor_id, operiod, month"""

YEAR_OVER_YEAR = f"""
WITH monthly AS (
    SELECT *, sum(fact) OVER (PARTITION BY var_id, operiod, dor_id, year ORDER BY month) AS to_date
    FROM (SELECT var_id, operiod, dor_id, year, month, coalesce(sum(fact), 0) AS fact
          FROM ({ROAD_SERIES_FACTS}) GROUP BY ALL))
SELECT m.var_id, m.operiod, m.dor_id, m.month, m.fact, m.to_date AS year_to_date,
       p.fact AS previous_fact, p.to_date AS previous_year_to_date,
       CASE WHEN abs(p.fact) >= 0.005 THEN m.fact / p.fact END AS ratio
FROM monthly m LEFT JOIN monthly p
  ON m.var_id = p.var_id AND m.operiod = p.operiod AND m.dor_id = p.dor_id
 AND m.year = p.year + 1 AND right(m.month, 2) = right(p.month, 2)"""

SERIES_GAPS = f"""
WITH reported AS (
    SELECT *, lag(start) OVER (PARTITION BY unit_id, var_id, operiod ORDER BY start) AS previous
    FROM (SELECT DISTINCT unit_id, var_id, operiod, date_trunc('month', fact_date) AS start
          FROM ({UNIT_SERIES_FACTS}) WHERE fact_date IS NOT NULL AND fact IS NOT NULL))
SELECT unit_id, var_id, operiod, strftime(previous + INTERVAL 1 MONTH, '%Y-%m') AS first_month,
       strftime(start - INTERVAL 1 MONTH, '%Y-%m') AS last_month,
       (date_diff('month', previous, start) - 1)::INT AS missing_months
FROM reported WHERE missing_months > 0"""

OUTLIERS = f"""
WITH centred AS (
    SELECT row_no, unit_id, var_id, operiod, fact, median(fact) OVER series AS median
    FROM ({UNIT_SERIES_FACTS}) WHERE isfinite(fact)
    WINDOW series AS (PARTITION BY unit_id, var_id, operiod)
    QUALIFY count(*) OVER series >= 12)
SELECT *, 0.6745::DOUBLE * (fact - median) / mad AS score
FROM (SELECT *, median(abs(fact - median)) OVER (PARTITION BY unit_id, var_id, operiod) AS mad
      FROM centred)
WHERE mad > 0 AND abs(score) > 3.5"""

POINT_IN_TIME_TOTALS = f"""
WITH arrivals AS (
    SELECT *, strftime(loaded_at, '%Y-%m') AS loaded FROM ({ROAD_SERIES_FACTS})
    WHERE unit_id IS NOT NULL AND loaded_at IS NOT NULL),
months AS (SELECT DISTINCT var_id, operiod, dor_id, year, loaded AS as_of_month FROM arrivals),
in_force AS (
    FROM months JOIN arrivals USING (var_id, operiod, dor_id, year) WHERE loaded <= as_of_month
    QUALIFY row_no = max(row_no) OVER (
        PARTITION BY var_id, operiod, dor_id, unit_id, fact_date, as_of_month))
SELECT var_id, operiod, dor_id, year, as_of_month,
       count(*) FILTER (isfinite(fact)) AS value_count,
       coalesce(sum(fact) FILTER (isfinite(fact)), 0) AS total
FROM in_force GROUP BY ALL"""
