"""DuckDB reference queries for the output of the streaming jobs in ``records``."""

from quayside.plans.common_sql import (
    DATED_RECORDS,
    PRODUCTS,
    TOTALS,
    PREVIOUS_YEAR_JOIN_CONDITION,
)
from quayside.plans.layers_sql import SILVER_IMPORTS

STREAM_SILVER_APPEND = SILVER_IMPORTS

STREAM_GOLD_UPSERT = f"""
WITH {TOTALS}, {PRODUCTS}
SELECT year, state, ncm_code, ncm_description, value_usd / 1e6 AS total_usd, record_count
FROM totals LEFT JOIN products USING (ncm_code)
"""

STREAM_STATE_RACE = f"""
WITH {DATED_RECORDS},
frames AS (SELECT DISTINCT year, month FROM dated)
SELECT f.year, f.month,
       row_number() OVER (PARTITION BY f.year, f.month ORDER BY sum(value_usd) DESC, state NULLS LAST)::INT AS position,
       state, sum(value_usd) / 1e9 AS total_usd
FROM frames f JOIN dated d ON d.year = f.year AND d.month <= f.month
GROUP BY f.year, f.month, state QUALIFY position <= 10
"""

STREAM_SURGE_ALERTS = f"""
WITH {DATED_RECORDS},
years AS (SELECT year, state, ncm_code, sum(value_usd) AS value_usd FROM dated GROUP BY ALL),
running AS (
    SELECT year, state, ncm_code, month,
           sum(sum(value_usd)) OVER (PARTITION BY year, state, ncm_code ORDER BY month) AS to_date
    FROM dated GROUP BY year, state, ncm_code, month
)
SELECT t.year, t.state, t.ncm_code, min(month) AS alert_month, min(to_date)::BIGINT AS year_to_date_usd,
       p.value_usd::BIGINT AS previous_usd
FROM running t JOIN years p ON {PREVIOUS_YEAR_JOIN_CONDITION}
WHERE to_date >= 1000000 AND to_date >= 2 * p.value_usd GROUP BY ALL
"""
