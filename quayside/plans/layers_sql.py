"""DuckDB reference queries for the jobs in ``layers``."""

from quayside.plans.common_sql import (
    PRODUCTS,
    RANKED,
    RECORDS,
    STATE_RANKS,
    TOTALS,
    format_one_decimal,
    to_utc,
)

SILVER_IMPORTS = f"""
WITH {RECORDS}, {PRODUCTS}
SELECT year, month, state, country_code, value_usd, 'IMPORT' AS flow_type, ncm_code, ncm_description
FROM records LEFT JOIN products USING (ncm_code)
"""

SILVER_COMPACTION = f"""
WITH {RECORDS}
SELECT year, count(*) AS record_count, sum(value_usd)::BIGINT AS value_usd FROM records GROUP BY year
"""

GOLD_PRODUCT_RANKING = f"""
WITH {RANKED}, {PRODUCTS}
SELECT year, state, ncm_code, ncm_description, value_usd / 1e6 AS total_usd, position
FROM ranked LEFT JOIN products USING (ncm_code)
WHERE year = 2025 AND state = 'SP'
"""

GOLD_REQUESTED_RUNS = f"""
WITH {TOTALS},
runs AS (
    SELECT run_id,
           CASE WHEN target_year IS NULL THEN year({to_utc("interval_start")})
                WHEN regexp_full_match(target_year, '[0-9]{{4}}') THEN try_cast(target_year AS INT) END::INT AS year
    FROM run_requests
),
years AS (
    SELECT year, count(*) FILTER (state = 'SP') AS product_count,
           coalesce(sum(value_usd) FILTER (state = 'SP'), 0) / 1e6 AS total_usd
    FROM totals GROUP BY year
)
SELECT run_id, runs.year,
       CASE WHEN runs.year IS NULL THEN 'invalid' WHEN years.year IS NULL THEN 'missing' ELSE 'built' END AS status,
       product_count, total_usd
FROM runs LEFT JOIN years ON runs.year = years.year
"""

STATE_RACE_FRAMES = f"""
WITH {STATE_RANKS},
indexed AS (SELECT *, (dense_rank() OVER (ORDER BY state NULLS LAST) - 1)::INT AS category_index FROM state_ranks)
SELECT year, state, value_usd / 1e9 AS total_usd, position,
       (count(*) OVER (PARTITION BY year) - position)::INT AS bar_index,
       category_index,
       category_index / (SELECT max(category_index) + 1 FROM indexed) AS palette_position,
       'US$ ' || {format_one_decimal("value_usd", 10**9, "B")} AS label,
       (SELECT min(year) || ' à ' || max(year) FROM indexed) AS period
FROM indexed WHERE position <= 10
"""

PRODUCT_SERIES = f"""
WITH {TOTALS}
SELECT year, value_usd / 1e6 AS total_usd_millions,
       'US$ ' || {format_one_decimal("value_usd", 10**6, "M")} AS label,
       min(year) OVER () || '-' || max(year) OVER () AS period
FROM totals WHERE state = 'SP' AND ncm_code = '30043929'
"""

PRODUCT_RANK = f"""
WITH {RANKED}, {PRODUCTS}
SELECT year, state, ncm_code, ncm_description, value_usd / 1e6 AS total_usd, product_rank
FROM ranked LEFT JOIN products USING (ncm_code)
"""

# A new lake has no Gold yet, so every product is reported as missing.
GOLD_REPAIR = f"""
WITH {RANKED}
SELECT year, state, count(*) AS missing_products, 0::BIGINT AS surplus_products, 0::BIGINT AS stale_products,
       true AS rebuilt
FROM totals WHERE state = 'SP' GROUP BY year, state
"""
