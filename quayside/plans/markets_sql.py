"""DuckDB reference queries for the jobs in ``markets``."""

from quayside.plans.common_sql import (
    RANKED,
    RECORDS,
    STATE_RANKS,
    TOTALS,
    format_magnitude,
)

STATE_TOTALS = f"""
WITH {STATE_RANKS}
SELECT year, state, value_usd / 1e9 AS total_usd, position, {format_magnitude("value_usd")} AS label
FROM state_ranks
"""

TOP_PRODUCTS_WITH_REST = f"""
WITH {RANKED},
cut AS (
    SELECT year, state, least(position, 11) AS position, CASE WHEN ranked.position <= 10 THEN ncm_code END AS ncm_code,
           count(*) AS product_count, sum(value_usd)::BIGINT AS value_usd
    FROM ranked GROUP BY ALL
)
SELECT *, value_usd / sum(value_usd) OVER (PARTITION BY year, state) AS share,
       sum(value_usd) OVER (PARTITION BY year, state ORDER BY position) / sum(value_usd) OVER (PARTITION BY year, state)
           AS cumulative_share
FROM cut
"""

PARTNER_COUNTRY_RACE = f"""
WITH {RECORDS},
places AS (
    SELECT year, state,
           row_number() OVER (PARTITION BY year, state ORDER BY sum(value_usd) DESC, country_code NULLS LAST)::INT
               AS position,
           country_code, sum(value_usd) / 1e6 AS total_usd,
           sum(value_usd) / sum(sum(value_usd)) OVER (PARTITION BY year, state) AS share
    FROM records GROUP BY year, state, country_code
)
SELECT t.*, p.position AS previous_position
FROM places t LEFT JOIN places p
  ON p.year = t.year - 1 AND p.state IS NOT DISTINCT FROM t.state AND p.country_code IS NOT DISTINCT FROM t.country_code
WHERE t.position <= 10
"""

ORIGIN_CONCENTRATION = f"""
WITH {RECORDS},
countries AS (
    SELECT year, ncm_code, country_code, sum(value_usd) AS usd,
           sum(sum(value_usd)) OVER (PARTITION BY year, ncm_code) AS whole,
           sum(sum(value_usd)) OVER by_size AS covered,
           row_number() OVER by_size AS place
    FROM records WHERE country_code IS NOT NULL GROUP BY year, ncm_code, country_code
    WINDOW by_size AS (PARTITION BY year, ncm_code ORDER BY sum(value_usd) DESC, country_code)
)
SELECT year, ncm_code, sum(usd)::BIGINT AS value_usd, count(*)::INT AS country_count,
       arg_min(country_code, place) AS top_country, max(usd / whole) AS top_share,
       sum((usd / whole) ** 2) AS concentration,
       (min(place) FILTER (covered * 5 >= whole * 4))::INT AS countries_for_80_pct
FROM countries GROUP BY year, ncm_code
"""

STATE_SPECIALISATION = f"""
WITH {RECORDS},
cells AS (
    SELECT year, state, ncm_code[:4] AS heading, sum(value_usd)::BIGINT AS value_usd
    FROM records WHERE regexp_full_match(ncm_code, '[0-9]{{8}}') GROUP BY ALL
)
SELECT *, value_usd / sum(value_usd) OVER (PARTITION BY year, state) AS state_share,
       sum(value_usd) OVER (PARTITION BY year, heading) / sum(value_usd) OVER (PARTITION BY year) AS national_share,
       state_share / national_share AS quotient
FROM cells
"""

IMPORT_CUBE = f"""
WITH {RECORDS},
chaptered AS (
    SELECT *, CASE WHEN regexp_full_match(ncm_code, '[0-9]{{8}}') THEN ncm_code[:2] END AS chapter FROM records
)
SELECT grouping(year, state, country_code, chapter)::INT AS rolled_up, year, state, country_code, chapter,
       count(*) AS record_count, sum(value_usd)::BIGINT AS value_usd, count(DISTINCT ncm_code) AS product_count
FROM chaptered GROUP BY CUBE (year, state, country_code, chapter) HAVING count(*) > 0
"""

_IPF_STEPS = ",".join(
    f"""
step_{step + 1} AS MATERIALIZED (
    SELECT * REPLACE (expected_usd * sum(value_usd) OVER margin / sum(expected_usd) OVER margin AS expected_usd)
    FROM step_{step} WINDOW margin AS (PARTITION BY {margin})
)"""
    for step, margin in enumerate(
        ["state, ncm_code", "year, ncm_code", "year, state"] * 10
    )
)

EXPECTED_TOTALS_FIT = f"""
WITH {TOTALS},
step_0 AS (SELECT year, state, ncm_code, value_usd, 1::DOUBLE AS expected_usd FROM totals),
{_IPF_STEPS}
SELECT *, value_usd / expected_usd AS lift FROM step_30
"""

HEAVY_LANES = f"""
WITH {RECORDS}
SELECT year, state, ncm_code, country_code, sum(value_usd)::BIGINT AS estimated_usd,
       (sum(sum(value_usd)) OVER (PARTITION BY year))::BIGINT AS year_usd
FROM records GROUP BY year, state, ncm_code, country_code
QUALIFY estimated_usd::HUGEINT * 500 >= year_usd
"""

PRODUCT_VALUE_CLASSES = f"""
WITH {RANKED},
running AS (
    SELECT *, sum(value_usd) OVER (PARTITION BY year, state ORDER BY position) AS running_usd,
           sum(value_usd) OVER (PARTITION BY year, state) AS state_usd
    FROM ranked
)
SELECT year, state, ncm_code, value_usd, running_usd / state_usd AS cumulative_share,
       CASE WHEN (running_usd - value_usd) * 100 < state_usd * 80 THEN 'A'
            WHEN (running_usd - value_usd) * 100 < state_usd * 95 THEN 'B' ELSE 'C' END AS value_class
FROM running
"""
