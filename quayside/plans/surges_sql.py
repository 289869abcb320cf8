"""DuckDB reference queries for the jobs in ``surges``."""

from quayside.plans.common_sql import (
    DATED_RECORDS,
    GROWTH_PCT,
    PRODUCTS,
    RANKED,
    PREVIOUS_YEAR_JOIN_CONDITION,
)

_SURGES = f"""{RANKED},
surges AS (
    SELECT t.*, p.value_usd AS previous_usd, {GROWTH_PCT} AS growth_pct, p.product_rank - t.product_rank AS rank_gain
    FROM ranked t JOIN ranked p ON {PREVIOUS_YEAR_JOIN_CONDITION}
    WHERE t.value_usd - p.value_usd >= p.value_usd AND t.product_rank <= 10
)"""

SURGING_PRODUCTS = f"""
WITH {_SURGES}, {PRODUCTS}
SELECT year, state, ncm_code, ncm_description, value_usd / 1e6 AS total_usd, product_rank, growth_pct, rank_gain
FROM surges LEFT JOIN products USING (ncm_code)
"""

GET_SURGE_ORIGINS = f"""
WITH {_SURGES},
supplied AS (
    SELECT s.year, s.state, s.ncm_code, country_code, s.value_usd - s.previous_usd AS increase,
           coalesce(sum(r.value_usd) FILTER (r.year = s.year), 0)::BIGINT AS now_usd,
           coalesce(sum(r.value_usd) FILTER (r.year < s.year), 0)::BIGINT AS before_usd,
           min(month) FILTER (r.year = s.year AND month BETWEEN 1 AND 12) AS first_month
    FROM surges s JOIN records r
      ON r.state IS NOT DISTINCT FROM s.state AND r.ncm_code IS NOT DISTINCT FROM s.ncm_code
          AND s.year - r.year IN (0, 1)
    GROUP BY ALL
)
SELECT year, state, ncm_code, country_code, now_usd AS value_usd, before_usd AS previous_usd,
       (now_usd - before_usd) / increase AS share_of_increase, first_month
FROM supplied
"""

GET_SURGE_BREADTH = f"""
WITH {_SURGES}
SELECT s.year, s.state, s.ncm_code, s.value_usd, count(*) AS record_count,
       count(DISTINCT month) FILTER (month BETWEEN 1 AND 12)::INT AS month_count,
       max(r.value_usd) AS largest_usd, growth_pct,
       100 * ((s.value_usd - largest_usd - previous_usd) / previous_usd) AS growth_without_largest_pct,
       s.value_usd - largest_usd - previous_usd >= previous_usd AS holds_without_largest
FROM surges s JOIN records r
  ON r.year = s.year AND r.state IS NOT DISTINCT FROM s.state AND r.ncm_code IS NOT DISTINCT FROM s.ncm_code
GROUP BY s.year, s.state, s.ncm_code, s.value_usd, previous_usd, growth_pct
"""

EARLY_SURGE_BACKTEST = f"""
WITH {DATED_RECORDS},
to_date AS (
    SELECT year, state, ncm_code, through_month::INT AS through_month, sum(value_usd) AS whole_usd,
           coalesce(sum(value_usd) FILTER (month <= through_month), 0) AS usd
    FROM (SELECT *, unnest(range(1, 13)) AS through_month FROM dated WHERE year <= 2025) GROUP BY ALL
),
judged AS (
    SELECT t.year, t.through_month, t.usd >= greatest(2 * p.usd, 1000000) AS signal,
           t.whole_usd >= greatest(2 * p.whole_usd, 1000000) AS outcome
    FROM to_date t JOIN to_date p ON p.through_month = t.through_month AND {PREVIOUS_YEAR_JOIN_CONDITION}
)
SELECT year, through_month, count(*) FILTER (signal) AS signalled, count(*) FILTER (outcome) AS grown,
       count(*) FILTER (signal AND outcome) AS confirmed,
       confirmed / nullif(signalled, 0) AS precision, confirmed / nullif(grown, 0) AS recall
FROM judged GROUP BY year, through_month
"""
