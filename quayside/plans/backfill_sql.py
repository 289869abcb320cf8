"""DuckDB SQL reference queries for the ``backfill`` jobs."""

from quayside.plans.common_sql import PRODUCTS, RANKED, TOTALS

BACKFILL_YEARS = f"""
WITH {RANKED}, {PRODUCTS}
SELECT year, state, ncm_code, ncm_description, value_usd / 1e6 AS total_usd, position
FROM ranked LEFT JOIN products USING (ncm_code)
WHERE year BETWEEN 2015 AND 2026 AND state = 'SP'
"""

BACKFILL_RESUME = f"""
WITH {TOTALS}
SELECT year, sum(record_count)::BIGINT AS silver_rows, sum(value_usd)::BIGINT AS silver_usd,
       count(*) FILTER (state = 'SP') AS gold_rows,
       coalesce(sum(value_usd) FILTER (state = 'SP'), 0) / 1e6 AS gold_usd_millions,
       CASE WHEN year < 2020 THEN 1 ELSE 2 END AS finished_in_run
FROM totals GROUP BY year
"""

BACKFILL = BACKFILL_YEARS

CATCH_UP = f"SELECT * REPLACE (1 AS finished_in_run) FROM ({BACKFILL_RESUME})"
