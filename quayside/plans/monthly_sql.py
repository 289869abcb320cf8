"""DuckDB reference queries for the jobs in ``monthly``."""

from quayside.plans.common_sql import DATED_RECORDS

_SERIES = f"""{DATED_RECORDS},
series AS (
    SELECT state, ncm_code, year, month, sum(value_usd)::BIGINT AS value_usd, ln(sum(value_usd)) AS x,
           count(*) OVER (PARTITION BY state, ncm_code)::INT AS month_count
    FROM dated GROUP BY state, ncm_code, year, month
)"""

MONTHLY_ROLLING_TOTALS = f"""
WITH {DATED_RECORDS},
months AS (SELECT ncm_code, year::BIGINT * 12 + month - 1 AS turn, sum(value_usd) AS usd FROM dated GROUP BY ALL),
calendar AS (SELECT ncm_code, unnest(range(min(turn), max(turn) + 1)) AS turn FROM months GROUP BY ncm_code),
filled AS (
    SELECT c.ncm_code, c.turn, (c.turn // 12)::INT AS year, (c.turn % 12 + 1)::INT AS month,
           coalesce(usd, 0)::BIGINT AS value_usd
    FROM calendar c LEFT JOIN months m ON m.turn = c.turn AND m.ncm_code IS NOT DISTINCT FROM c.ncm_code
),
summed AS (
    SELECT * EXCLUDE (turn),
           (sum(value_usd) OVER (PARTITION BY ncm_code, year ORDER BY month))::BIGINT AS year_to_date_usd,
           (sum(value_usd) OVER (PARTITION BY ncm_code ORDER BY turn RANGE 11 PRECEDING))::BIGINT AS rolling_usd,
           nullif(sum(value_usd) OVER (PARTITION BY ncm_code ORDER BY turn RANGE BETWEEN 23 PRECEDING
               AND 12 PRECEDING), 0) AS earlier
    FROM filled
)
SELECT * EXCLUDE (earlier), 100 * ((rolling_usd - earlier) / earlier) AS rolling_growth_pct FROM summed
"""

SEASONAL_PROFILE = f"""
WITH {DATED_RECORDS},
complete AS (
    SELECT * FROM dated WHERE year IN (SELECT year FROM dated GROUP BY year HAVING count(DISTINCT month) = 12)
),
shares AS (
    SELECT ncm_code, year, month, sum(value_usd) / sum(sum(value_usd)) OVER (PARTITION BY ncm_code, year) AS share
    FROM complete GROUP BY ncm_code, year, month
),
calendar AS (
    SELECT ncm_code, unnest(range(1, 13))::INT AS month, count(DISTINCT year)::INT AS year_count
    FROM complete GROUP BY ncm_code
),
means AS (
    SELECT c.ncm_code, c.month, year_count, coalesce(sum(share), 0) / year_count AS mean_share
    FROM calendar c LEFT JOIN shares s ON s.month = c.month AND s.ncm_code IS NOT DISTINCT FROM c.ncm_code
    GROUP BY c.ncm_code, c.month, year_count
)
SELECT *, sum(mean_share) OVER (PARTITION BY ncm_code ORDER BY month) AS cumulative_share FROM means
"""

MONTHLY_ANOMALIES = f"""
WITH {_SERIES},
centred AS (SELECT *, median(x) OVER (PARTITION BY state, ncm_code) AS m FROM series WHERE month_count >= 12),
spread AS (SELECT *, nullif(median(abs(x - m)) OVER (PARTITION BY state, ncm_code), 0) AS d FROM centred)
SELECT state, ncm_code, year, month, value_usd, exp(m) AS typical_usd, 0.6745 * (x - m) / d AS score
FROM spread WHERE abs(score) > 3.5
"""

LEVEL_SHIFTS = f"""
WITH {_SERIES},
splits AS (
    SELECT state, ncm_code, month_count, year, month,
           count(*) OVER earlier AS a, count(*) OVER later AS b, avg(x) OVER later - avg(x) OVER earlier AS shift,
           count(DISTINCT value_usd) OVER (PARTITION BY state, ncm_code) AS levels
    FROM series WHERE month_count >= 24
    WINDOW earlier AS (PARTITION BY state, ncm_code ORDER BY year,
        month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY state, ncm_code ORDER BY year, month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT state, ncm_code, month_count, year AS shift_year, month AS shift_month, exp(shift) AS factor
FROM splits WHERE a >= 6 AND b >= 6 AND levels > 1
QUALIFY row_number() OVER (PARTITION BY state, ncm_code ORDER BY round(a * b * shift * shift, 8) DESC, a) = 1
"""
