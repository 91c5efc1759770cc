"""DuckDB reference queries that compute the landing jobs' results from the source tables."""

from tallyard.functions.sql import clean_name, stripped

CLIENT_DATA_LINES = """
SELECT * FROM client_lines
WHERE NOT contains(line_text, 'FULL_CLIENT_NAME') AND NOT contains(line_text, 'varchar')"""

CLIENTS = f"""
SELECT line_no,
       {stripped("substr(line_text, 1, 34)")} AS full_client_name,
       {stripped("substr(line_text, 35, 10)")} AS passport,
       {stripped("substr(line_text, 45, 6)")} AS license,
       {stripped("substr(line_text, 53, 17)")} AS vin
FROM ({CLIENT_DATA_LINES})"""

STAFF_OBJECTS = """
WITH arrays AS (
    SELECT file_no, json_extract(document, '$[*]') AS elements
    FROM (SELECT file_no, TRY_CAST(body AS JSON) AS document FROM employee_files)
    WHERE json_type(document) = 'ARRAY')
SELECT file_no, generate_subscripts(elements, 1)::INT AS element_no, unnest(elements) AS element
FROM arrays
WHERE len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) = len(elements)"""

STAFF_TEXT = f"""
SELECT file_no, element_no, element ->> 'emp_num' AS emp_num, element ->> 'last_name' AS last_name,
       element ->> 'first_name' AS first_name, element ->> 'second_name' AS second_name,
       element ->> 'coeff' AS coeff
FROM ({STAFF_OBJECTS})"""

RAW_STAFF = f"""
SELECT * REPLACE (TRY_CAST(regexp_extract(emp_num, '^-?[0-9]+$') AS BIGINT) AS emp_num,
                  TRY_CAST(regexp_extract(coeff, '^-?[0-9]+$') AS BIGINT) AS coeff)
FROM ({STAFF_TEXT})"""

LANDED_STAFF = f"""
SELECT file_no, element_no, emp_num, {clean_name("last_name")} AS last_name,
       {clean_name("first_name")} AS first_name, {clean_name("second_name")} AS second_name, coeff
FROM ({STAFF_TEXT})"""

FACTS_AS_CSV = """
SELECT * REPLACE (nullif(var_id, '') AS var_id, nullif(operiod, '') AS operiod,
                  CASE WHEN NOT isnan(fact) THEN fact END AS fact)
FROM indicator_facts"""
