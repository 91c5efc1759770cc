"""Brute-force DuckDB reference queries for the matching jobs, run against the source tables."""

from tallyard.functions.sql import WHITESPACE, stripped
from tallyard.plans.landing.sql import CLIENTS

_CLIENTS_WITH_VALID_PASSPORT = (
    f"FROM ({CLIENTS}) WHERE regexp_full_match(passport, '[0-9]{{10}}')"
)

HOUSEHOLDS = f"""
WITH RECURSIVE owned AS (
    SELECT DISTINCT passport,
           CASE WHEN length(vin) = 17 AND vin <> repeat('0', 17) THEN vin END AS vin
    FROM ({_CLIENTS_WITH_VALID_PASSPORT})),
links AS (SELECT a.passport AS a, b.passport AS b FROM owned a JOIN owned b USING (vin)),
reached(passport, other) AS (
    SELECT passport, passport FROM owned
    UNION SELECT passport, b FROM reached JOIN links ON other = a),
members AS (SELECT passport, min(other) AS household, count(*) AS member_count
            FROM reached GROUP BY passport)
SELECT passport, household, member_count, car_count
FROM members JOIN (SELECT household, count(DISTINCT vin) AS car_count
                   FROM members JOIN owned USING (passport) GROUP BY household) USING (household)"""

SIMILAR_CLIENTS = f"""
WITH names AS (
    SELECT DISTINCT passport,
           regexp_replace(replace(lower(full_client_name), 'ё', 'е'),
                          '{WHITESPACE}+', ' ', 'g') AS name
    FROM ({_CLIENTS_WITH_VALID_PASSPORT}) WHERE full_client_name <> '')
SELECT a.passport AS passport_a, b.passport AS passport_b, min(name) AS shared_name,
       list_filter(range(1, 11), lambda i: a.passport[i] <> b.passport[i])[1]::INT AS position
FROM names a JOIN names b USING (name)
WHERE a.passport < b.passport AND hamming(a.passport, b.passport) = 1
GROUP BY a.passport, b.passport"""

VIN_SUGGESTIONS = f"""
WITH registered AS (
    SELECT DISTINCT vin FROM ({CLIENTS}) WHERE regexp_full_match(vin, '[A-Z0-9]{{17}}')),
unknown AS (
    SELECT *, plain IN (FROM registered) AS exact
    FROM (SELECT vin, count(*) AS task_count,
                 translate({stripped("vin")}, 'abcdefghijklmnopqrstuvwxyz',
                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
          FROM task_rows ANTI JOIN registered USING (vin) WHERE vin IS NOT NULL GROUP BY vin))
SELECT u.vin, task_count, CASE WHEN exact THEN 0 WHEN count(r.vin) > 0 THEN 1 END AS distance,
       count(r.vin) AS candidate_count,
       CASE WHEN count(r.vin) = 1 THEN max(r.vin) END AS suggested_vin
FROM unknown u LEFT JOIN registered r
  ON CASE WHEN exact THEN plain = r.vin
          WHEN length(plain) = 17
          THEN hamming(regexp_replace(plain, '[^A-Z0-9]', '?', 'g'), r.vin) = 1 END
GROUP BY u.vin, task_count, exact"""
