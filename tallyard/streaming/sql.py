"""DuckDB reference queries that compute the streaming jobs' final output from the source tables."""

from tallyard.plans.indicators.sql import (
    AVERAGE_REPORT,
    CUMULATIVE_REPORT,
    NORMALIZED_FACTS,
    ROAD_SERIES_FACTS,
)
from tallyard.plans.landing.sql import CLIENTS

ROUTED_CLIENTS = f"""
SELECT *,
       if(regexp_full_match(passport, '[0-9]{{10}}') AND regexp_full_match(vin, '[A-Z0-9]{{17}}'),
          'landed', 'quarantine') AS destination
FROM ({CLIENTS})"""

REVENUE_REPORT = f"""
SELECT year, dor_name, fact, cumulative_sum, average_fact
FROM ({CUMULATIVE_REPORT}) JOIN ({AVERAGE_REPORT}) USING (year)"""

RUNNING_TOTALS = f"""
SELECT row_no, var_id, operiod, dor_id, fact,
       CASE WHEN fact IS NOT NULL
            THEN sum(fact) OVER (PARTITION BY var_id, operiod, dor_id ORDER BY row_no)
       END AS cumulative_sum
FROM ({NORMALIZED_FACTS}) WHERE var_id IS NOT NULL AND operiod IS NOT NULL AND dor_id IS NOT NULL"""

MONTHLY_TOTALS = f"""
SELECT var_id, operiod, dor_id, month, count(*) AS row_count, coalesce(sum(fact), 0) AS fact
FROM (SELECT DISTINCT var_id, operiod, dor_id, fact_date, month, unit_id, fact
      FROM ({ROAD_SERIES_FACTS}))
GROUP BY ALL"""
