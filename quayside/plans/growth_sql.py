"""DuckDB SQL for the expected output of the ``growth`` jobs."""

from quayside.plans.common_sql import (
    DATED_RECORDS,
    GROWTH_PCT,
    PRODUCTS,
    RECORDS,
    TOTALS,
    PREVIOUS_YEAR_JOIN_CONDITION,
)

YEAR_OVER_YEAR_GROWTH = f"""
WITH {TOTALS}
SELECT t.year, t.state, t.ncm_code, t.value_usd / 1e6 AS total_usd, p.value_usd / 1e6 AS previous_usd,
       {GROWTH_PCT} AS growth_pct
FROM totals t LEFT JOIN totals p ON {PREVIOUS_YEAR_JOIN_CONDITION}
"""

YEAR_TO_DATE_RANKING = f"""
WITH {DATED_RECORDS}, {PRODUCTS},
latest AS (SELECT year AS last_year, month AS through_month FROM dated ORDER BY year DESC, month DESC LIMIT 1),
periods AS (
    SELECT year, last_year, through_month, state, ncm_code, sum(value_usd)::BIGINT AS value_usd,
           rank() OVER (PARTITION BY year, state ORDER BY sum(value_usd) DESC)::INT AS product_rank
    FROM dated JOIN latest ON month <= through_month GROUP BY year, last_year, through_month, state, ncm_code
)
SELECT t.year, t.through_month, t.state, t.ncm_code, ncm_description, t.value_usd, p.value_usd AS previous_usd,
       t.product_rank, p.product_rank AS previous_rank, {GROWTH_PCT} AS growth_pct
FROM periods t LEFT JOIN periods p ON {PREVIOUS_YEAR_JOIN_CONDITION} LEFT JOIN products ON products.ncm_code = t.ncm_code
WHERE t.year = t.last_year
"""

GROWTH_CONTRIBUTORS = f"""
WITH {TOTALS},
states AS (SELECT year, state, sum(value_usd) AS value_usd FROM totals GROUP BY ALL),
comparable AS (
    SELECT t.year, t.state, p.value_usd AS base_usd
    FROM states t JOIN states p ON p.year = t.year - 1 AND p.state IS NOT DISTINCT FROM t.state
),
changes AS (
    SELECT coalesce(t.year, p.year + 1) AS year, coalesce(t.state, p.state) AS state,
           coalesce(t.ncm_code, p.ncm_code) AS ncm_code,
           coalesce(t.value_usd, 0) - coalesce(p.value_usd, 0) AS change_usd
    FROM totals t FULL JOIN totals p ON {PREVIOUS_YEAR_JOIN_CONDITION}
)
SELECT c.year, c.state, CASE WHEN change_usd > 0 THEN 'gain' ELSE 'loss' END AS direction,
       row_number() OVER (PARTITION BY c.year, c.state, change_usd > 0 ORDER BY abs(change_usd) DESC,
           ncm_code NULLS LAST)::INT AS position,
       ncm_code, change_usd, 100 * (change_usd / base_usd) AS contribution_pct
FROM changes c JOIN comparable s ON s.year = c.year AND s.state IS NOT DISTINCT FROM c.state
WHERE change_usd <> 0 QUALIFY position <= 5
"""

PRODUCT_TURNOVER = f"""
WITH {TOTALS},
coded AS (SELECT *, min(year) OVER (PARTITION BY state, ncm_code) AS first_year FROM totals WHERE ncm_code IS NOT NULL)
SELECT coalesce(t.year, p.year + 1) AS year, coalesce(t.state, p.state) AS state,
       count(*) FILTER (t.year = t.first_year) AS new_products,
       count(*) FILTER (t.year = p.year + 1) AS kept_products,
       count(*) FILTER (t.year > t.first_year AND p.year IS NULL) AS returning_products,
       count(*) FILTER (t.year IS NULL) AS dropped_products,
       coalesce(sum(t.value_usd) FILTER (t.year = t.first_year), 0)::BIGINT AS new_usd,
       coalesce(sum(p.value_usd) FILTER (t.year IS NULL), 0)::BIGINT AS dropped_usd
FROM coded t FULL JOIN coded p ON {PREVIOUS_YEAR_JOIN_CONDITION}
GROUP BY 1, 2 HAVING count(t.year) > 0
"""

GROWTH_STREAKS = f"""
WITH {TOTALS},
rising AS (
    SELECT t.*, p.value_usd AS previous_usd, t.year - row_number() OVER (PARTITION BY t.state,
           t.ncm_code ORDER BY t.year) AS island
    FROM totals t JOIN totals p ON {PREVIOUS_YEAR_JOIN_CONDITION} WHERE t.value_usd > p.value_usd
)
SELECT state, ncm_code, min(year) - 1 AS base_year, max(year) AS last_year, count(*)::INT AS rises,
       arg_min(previous_usd, year) AS base_usd, arg_max(value_usd, year) AS last_usd,
       (last_usd / base_usd) ** (1 / rises) AS yearly_factor
FROM rising GROUP BY state, ncm_code, island HAVING count(*) >= 3
"""

PRICE_VOLUME_SPLIT = f"""
WITH {RECORDS},
weighed AS (
    SELECT year, state, ncm_code, sum(value_usd) AS usd, sum(kg_liquido) AS kg
    FROM records WHERE kg_liquido > 0 GROUP BY ALL
)
SELECT t.year, t.state, t.ncm_code, t.usd / t.kg AS usd_per_kg, t.usd / p.usd AS value_factor,
       t.kg / p.kg AS volume_factor,
       (t.usd / t.kg) / (p.usd / p.kg) AS price_factor
FROM weighed t JOIN weighed p ON {PREVIOUS_YEAR_JOIN_CONDITION}
"""

IMPORT_PRICE_INDEX = f"""
WITH RECURSIVE {RECORDS},
weighed AS (
    SELECT year, state, ncm_code, sum(value_usd) AS usd, sum(value_usd) / sum(kg_liquido) AS price
    FROM records WHERE kg_liquido > 0 AND ncm_code IS NOT NULL GROUP BY ALL
),
matched AS (
    SELECT t.year, t.state, t.price / p.price AS change,
           (t.usd / sum(t.usd) OVER in_state + p.usd / sum(p.usd) OVER in_state) / 2 AS share
    FROM weighed t JOIN weighed p ON {PREVIOUS_YEAR_JOIN_CONDITION} WINDOW in_state AS (PARTITION BY t.year, t.state)
),
links AS (
    SELECT year, state, sum(usd)::BIGINT AS weighed_usd, count(change) AS matched_products,
           product(change ** share) AS link
    FROM (SELECT year, state, usd FROM weighed UNION ALL BY NAME FROM matched) GROUP BY ALL
),
chained AS (
    SELECT *, year AS base_year, 100::DOUBLE AS price_index FROM links WHERE matched_products = 0
    UNION ALL
    SELECT l.*, base_year, price_index * l.link
    FROM chained c JOIN links l ON l.year = c.year + 1 AND l.state IS NOT DISTINCT FROM c.state
    WHERE l.matched_products > 0
)
SELECT year, state, base_year, matched_products, price_index, weighed_usd,
       weighed_usd / price_index * 100 AS constant_usd
FROM chained
"""

GROWTH_SHIFT_SHARE = f"""
WITH {TOTALS},
sums AS (
    SELECT *, sum(value_usd) OVER (PARTITION BY year, ncm_code) AS product_usd,
           sum(value_usd) OVER (PARTITION BY year, state) AS state_usd,
           sum(value_usd) OVER (PARTITION BY year) AS year_usd
    FROM totals
),
expected AS (
    SELECT p.year + 1 AS year, p.state, p.state_usd, p.year_usd,
           sum(p.value_usd * (coalesce(t.product_usd, 0) / p.product_usd)) AS usd
    FROM sums p LEFT JOIN (SELECT DISTINCT year, ncm_code, product_usd FROM sums) t
      ON t.year = p.year + 1 AND t.ncm_code IS NOT DISTINCT FROM p.ncm_code
    GROUP BY ALL
)
SELECT e.year, e.state, coalesce(s.state_usd, 0)::BIGINT AS value_usd, e.state_usd::BIGINT AS previous_usd,
       y.year_usd / e.year_usd AS national_factor, usd / previous_usd / national_factor AS mix_factor,
       value_usd / nullif(usd, 0) AS local_factor
FROM expected e JOIN (SELECT DISTINCT year, year_usd FROM sums) y USING (year)
LEFT JOIN (SELECT DISTINCT year, state, state_usd FROM sums) s
  ON s.year = e.year AND s.state IS NOT DISTINCT FROM e.state
"""

EXPONENTIAL_GROWTH_FIT = f"""
WITH {TOTALS},
centred AS (
    SELECT state, ncm_code, year, ln(value_usd) AS log_usd,
           year - avg(year) OVER (PARTITION BY state, ncm_code) AS offset_years
    FROM totals WHERE year <= 2025
),
lines AS (
    SELECT state, ncm_code, count(*)::INT AS year_count, avg(year) AS mean_year, avg(log_usd) AS level,
           sum(offset_years * log_usd) / sum(offset_years ** 2) AS slope
    FROM centred GROUP BY ALL HAVING count(*) >= 4
)
SELECT state, ncm_code, year_count, exp(slope) AS yearly_factor,
       exp(level + slope * (2026 - mean_year)) AS trend_2026_usd
FROM lines
"""


def _mix_shifts(category_col: str) -> str:
    return f"""
WITH parts AS (
    SELECT co_ano AS year, co_ncm AS ncm_code, {category_col} AS part, sum(vl_fob) AS usd,
           sum(vl_fob) / sum(sum(vl_fob)) OVER (PARTITION BY co_ano, co_ncm) AS share
    FROM import_records WHERE vl_fob > 0 GROUP BY co_ano, co_ncm, {category_col}
),
paired AS (
    SELECT coalesce(t.year, p.year + 1) AS year, coalesce(t.ncm_code, p.ncm_code) AS ncm_code, t.part,
           t.usd, p.usd AS previous_usd, coalesce(t.share, 0) AS share, coalesce(p.share, 0) AS previous_share
    FROM parts t FULL JOIN parts p
      ON p.year = t.year - 1 AND p.ncm_code IS NOT DISTINCT FROM t.ncm_code AND p.part IS NOT DISTINCT FROM t.part
)
SELECT year, ncm_code, (sum(usd) OVER product)::BIGINT AS value_usd,
       (sum(previous_usd) OVER product)::BIGINT AS previous_usd,
       sum(abs(share - previous_share)) OVER product / 2 AS moved_share,
       part AS gainer, share AS gainer_share, previous_share AS gainer_previous_share
FROM paired WINDOW product AS (PARTITION BY year, ncm_code)
QUALIFY usd IS NOT NULL AND count(paired.previous_usd) OVER product > 0
    AND row_number() OVER (product ORDER BY usd IS NULL, share - previous_share DESC, part NULLS LAST) = 1
"""


ORIGIN_MIX_SHIFTS = _mix_shifts("co_pais")

TRANSPORT_MIX_SHIFTS = _mix_shifts("co_via")
