"""DuckDB SQL equivalents of the ``quality`` jobs."""

from quayside.plans.common_sql import DATED_RECORDS, PRODUCTS

LAYER_RECONCILIATION = f"""
WITH {PRODUCTS}
SELECT co_ano AS year, count(*) AS bronze_rows,
       count(*) FILTER (vl_fob IS NULL) AS null_value_rows,
       count(*) FILTER (vl_fob <= 0) AS nonpositive_rows,
       count(*) FILTER (vl_fob > 0) AS silver_rows,
       coalesce(sum(vl_fob) FILTER (vl_fob > 0), 0)::BIGINT AS silver_usd,
       count(*) FILTER (vl_fob > 0 AND ncm_description IS NULL) AS undescribed_rows,
       count(DISTINCT [co_ncm]) FILTER (vl_fob > 0 AND sg_uf_ncm = 'SP') AS gold_rows,
       coalesce(sum(vl_fob) FILTER (vl_fob > 0 AND sg_uf_ncm = 'SP'), 0) / 1e6 AS gold_usd_millions,
       coalesce(sum(vl_fob) FILTER (vl_fob > 0 AND sg_uf_ncm IS DISTINCT FROM 'SP'), 0)::BIGINT AS other_states_usd
FROM import_records LEFT JOIN products ON ncm_code = co_ncm
GROUP BY co_ano
"""

_FORMAT_CHECKS = {
    "co_mes": "co_mes BETWEEN 1 AND 12",
    "co_ncm": "regexp_full_match(co_ncm, '[0-9]{8}')",
    "co_pais": "regexp_full_match(co_pais, '[0-9]{3}')",
    "sg_uf_ncm": "regexp_full_match(sg_uf_ncm, '[A-Z]{2}')",
    "vl_fob": "vl_fob > 0",
}

BRONZE_COLUMN_PROFILE = "UNION ALL".join(f"""
SELECT co_ano AS year, '{column_name}' AS column_name, count(*) AS row_count, count(*) - count({column_name}) AS null_count,
       count(DISTINCT {column_name}) AS distinct_count, count(*) FILTER (NOT ({predicate})) AS invalid_count
FROM import_records GROUP BY co_ano
""" for column_name, predicate in _FORMAT_CHECKS.items())

REPEATED_RECORDS = """
SELECT *, CASE WHEN vl_fob > 0 THEN (copies - 1) * vl_fob ELSE 0 END AS surplus_usd
FROM (SELECT *, count(*) AS copies FROM import_records GROUP BY ALL) WHERE copies > 1
"""

MONTH_COVERAGE = f"""
WITH {DATED_RECORDS},
expected AS (
    SELECT year, state, last_month, unnest(range(1, last_month + 1)) AS month
    FROM (SELECT year, max(month) AS last_month FROM dated GROUP BY year), (SELECT DISTINCT state FROM dated)
),
present AS (SELECT DISTINCT year, state, month FROM dated)
SELECT e.year, e.state, last_month, last_month < 12 AS partial_year, count(p.month)::INT AS months_present,
       coalesce(string_agg(e.month, ',' ORDER BY e.month) FILTER (p.month IS NULL), '') AS missing_months
FROM expected e LEFT JOIN present p ON p.year = e.year AND p.month = e.month AND p.state IS NOT DISTINCT FROM e.state
GROUP BY e.year, e.state, last_month
"""

UNIT_PRICE_OUTLIERS = """
WITH lanes AS (
    SELECT co_ano AS year, sg_uf_ncm AS state, co_ncm AS ncm_code, co_pais AS country_code,
           sum(vl_fob)::BIGINT AS value_usd, sum(kg_liquido)::BIGINT AS weight_kg, value_usd / weight_kg AS usd_per_kg
    FROM import_records WHERE vl_fob > 0 AND kg_liquido > 0 AND co_ncm IS NOT NULL GROUP BY 1, 2, 3, 4
),
centred AS (
    SELECT *, median(ln(usd_per_kg)) OVER product AS m FROM lanes
    WINDOW product AS (PARTITION BY year, ncm_code) QUALIFY count(*) OVER product >= 8
),
spread AS (SELECT *, nullif(median(abs(ln(usd_per_kg) - m)) OVER (PARTITION BY year, ncm_code), 0) AS d FROM centred)
SELECT * EXCLUDE (m, d), exp(m) AS typical_usd_per_kg, 0.6745 * (ln(usd_per_kg) - m) / d AS score,
       value_usd - weight_kg * exp(m) AS gap_usd
FROM spread WHERE abs(score) > 3.5
"""

FEED_DRIFT = """
WITH traits AS (
    SELECT co_ano AS year, unnest(['state', 'country', 'transport', 'office', 'chapter', 'value_digits']) AS trait,
           unnest([sg_uf_ncm, co_pais, co_via, co_urf,
                   CASE WHEN regexp_full_match(co_ncm, '[0-9]{8}') THEN co_ncm[:2] END,
                   length(vl_fob::VARCHAR)::VARCHAR]) AS value
    FROM import_records WHERE vl_fob > 0
),
shares AS (
    SELECT year, trait, value, count(*) / sum(count(*)) OVER (PARTITION BY year, trait) AS share
    FROM traits GROUP BY year, trait, value
),
paired AS (
    SELECT coalesce(t.year, p.year + 1) AS year, coalesce(t.trait, p.trait) AS trait,
           coalesce(t.value, p.value) AS value, t.share AS now, p.share AS before,
           (coalesce(now, 0) + coalesce(before, 0)) / 2 AS mean, coalesce(now, 0) - coalesce(before, 0) AS change
    FROM shares t FULL JOIN shares p
      ON p.year = t.year - 1 AND p.trait = t.trait AND p.value IS NOT DISTINCT FROM t.value
)
SELECT year, trait, (sum(now * log2(now)) + sum(before * log2(before))) / 2 - sum(mean * log2(mean)) AS divergence,
       count(*) - count(before) AS new_values, count(*) - count(now) AS vanished_values,
       first(value ORDER BY abs(change) DESC, value NULLS LAST) AS mover,
       first(change ORDER BY abs(change) DESC, value NULLS LAST) AS mover_share_change
FROM paired GROUP BY ALL HAVING count(now) > 0 AND count(before) > 0
"""

FIRST_DIGIT_SCREEN = """
WITH digits AS (
    SELECT co_ano AS year, co_urf, digit, count(*) AS record_count,
           avg((vl_fob % 1000 = 0)::INT) AS whole_thousands_share,
           count(*) FILTER (vl_fob::VARCHAR LIKE digit || '%') AS seen, count(*) * log10(1 + 1 / digit) AS expected
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM import_records WHERE vl_fob > 0) GROUP BY co_ano, co_urf, digit
)
SELECT year, co_urf, record_count, whole_thousands_share, sum((seen - expected) ** 2 / expected) AS chi_square,
       avg(abs(seen - expected)) / record_count AS mean_deviation,
       CASE WHEN record_count >= 110 THEN chi_square > 20.09 AND mean_deviation > 0.015 END AS departs
FROM digits GROUP BY year, co_urf, record_count, whole_thousands_share
"""
