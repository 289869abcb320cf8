"""DuckDB reference queries for the jobs in ``learning`` whose models have a closed form."""

from quayside.plans.common_sql import RECORDS

MISSING_WEIGHT_IMPUTATION = f"""
WITH {RECORDS},
coded AS (SELECT *, CASE WHEN regexp_full_match(ncm_code, '[0-9]{{8}}') THEN ncm_code ELSE '' END AS code FROM records),
prices AS (
    SELECT level, geomean(value_usd / kg_liquido) AS usd_per_kg
    FROM (SELECT *, unnest([code[:digits] FOR digits IN range(0, length(code) + 1, 2)]) AS level FROM coded)
    WHERE kg_liquido > 0 GROUP BY level HAVING count(*) >= 5
),
incomplete AS (
    SELECT year, state, ncm_code, code, coalesce(sum(kg_liquido) FILTER (kg_liquido > 0), 0)::BIGINT AS declared_kg,
           count(*) FILTER (coalesce(kg_liquido, 0) <= 0) AS unweighed_records,
           sum(value_usd) FILTER (coalesce(kg_liquido, 0) <= 0)::BIGINT AS unweighed_usd
    FROM coded GROUP BY ALL HAVING unweighed_records > 0
)
SELECT year, state, ncm_code, declared_kg, unweighed_records, unweighed_usd,
       arg_max(unweighed_usd / usd_per_kg, length(level)) AS estimated_kg, max(length(level))::INT AS basis_digits
FROM (SELECT *, unnest([0, 2, 4, 6, 8]) AS digits FROM incomplete) LEFT JOIN prices ON level = code[:digits]
GROUP BY ALL
"""

LANE_SURVIVAL = f"""
WITH {RECORDS},
lane_years AS (
    SELECT *, year - row_number() OVER (PARTITION BY state, ncm_code, country_code ORDER BY year) AS spell
    FROM (SELECT DISTINCT state, ncm_code, country_code, year FROM records)
    WHERE year BETWEEN 2015 AND 2025 AND ncm_code IS NOT NULL AND country_code IS NOT NULL
),
spells AS (
    SELECT state, count(*) AS years, max(year) < 2025 AS is_over
    FROM lane_years GROUP BY state, ncm_code, country_code, spell HAVING min(year) > 2015
),
ages AS (
    SELECT state, age::INT AS age, count(*) AS spells_at_risk, count(*) FILTER (age = years) AS spells_ended
    FROM (SELECT *, unnest(range(1, years + is_over::INT)) AS age FROM spells) GROUP BY ALL
)
SELECT *, product(1 - spells_ended / spells_at_risk) OVER (PARTITION BY state ORDER BY age) AS survival FROM ages
"""
