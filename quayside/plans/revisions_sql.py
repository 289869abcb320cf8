"""DuckDB SQL equivalents of the ``revisions`` jobs."""

from quayside.plans.common_sql import (
    REVISED,
    TOTALS,
    PREVIOUS_YEAR_JOIN_CONDITION,
    format_one_decimal,
)

RELOAD_REVISED_YEARS = f"""
WITH {REVISED}
SELECT co_ano AS year, co_mes AS month, sg_uf_ncm AS state, revision_id,
       count(*) AS row_count, sum(vl_fob)::BIGINT AS value_usd
FROM revised WHERE vl_fob > 0 GROUP BY ALL
"""

GOLD_REVISION_MERGE = f"""
WITH {TOTALS}, {REVISED},
after AS (
    SELECT co_ano AS year, sg_uf_ncm AS state, co_ncm AS ncm_code, sum(vl_fob)::BIGINT AS value_usd
    FROM revised WHERE vl_fob > 0 GROUP BY ALL
)
SELECT coalesce(a.year, b.year) AS year, coalesce(a.state, b.state) AS state,
       coalesce(a.ncm_code, b.ncm_code) AS ncm_code,
       CASE WHEN b.year IS NULL THEN 'insert' WHEN a.year IS NULL THEN 'delete' ELSE 'update' END AS change,
       b.value_usd AS old_usd, a.value_usd AS new_usd
FROM totals b FULL JOIN after a
  ON a.year = b.year AND a.state IS NOT DISTINCT FROM b.state AND a.ncm_code IS NOT DISTINCT FROM b.ncm_code
WHERE a.value_usd IS DISTINCT FROM b.value_usd
"""

REVISION_RECORD_DIFF = f"""
WITH {REVISED},
sides AS (SELECT *, false AS is_after FROM import_records UNION ALL BY NAME SELECT *, true AS is_after FROM revised)
SELECT co_ano AS year, co_mes AS month, sg_uf_ncm AS state, co_pais AS country_code, co_ncm AS ncm_code,
       vl_fob AS value_usd,
       count(*) FILTER (NOT is_after) AS copies_before, count(*) FILTER (is_after) AS copies_after
FROM sides GROUP BY ALL HAVING copies_before <> copies_after
"""

REVISION_CAUSES = f"""
WITH changed AS (
    SELECT *, copies_after - copies_before AS gained,
           CASE WHEN bool_and(gained < 0) OVER alike THEN 'withdrawn'
                WHEN bool_and(gained > 0) OVER alike THEN 'reported_late' ELSE 'corrected' END AS cause
    FROM ({REVISION_RECORD_DIFF}) WINDOW alike AS (PARTITION BY year, month, state, country_code, ncm_code)
)
SELECT year, state, cause, coalesce(-sum(gained) FILTER (gained < 0), 0)::BIGINT AS removed_records,
       coalesce(sum(gained) FILTER (gained > 0), 0)::BIGINT AS added_records,
       coalesce(sum(gained * value_usd) FILTER (value_usd > 0), 0)::BIGINT AS change_usd
FROM changed GROUP BY ALL
"""

STATE_TOTALS_BY_REVISION = """
WITH publications AS (
    SELECT co_ano, revision_id, lag(revision_id) OVER (PARTITION BY co_ano ORDER BY revision_id) AS previous_id
    FROM (SELECT DISTINCT co_ano, revision_id FROM import_revisions)
),
amounts AS (
    SELECT co_ano, revision_id, sg_uf_ncm, vl_fob, true AS is_own FROM import_revisions
    UNION ALL
    SELECT p.co_ano, p.revision_id, sg_uf_ncm, vl_fob, false
    FROM publications p JOIN import_revisions r ON r.co_ano = p.co_ano AND r.revision_id = p.previous_id
    UNION ALL
    SELECT co_ano, revision_id, sg_uf_ncm, vl_fob, false
    FROM publications JOIN import_records USING (co_ano) WHERE previous_id IS NULL
),
compared AS (
    SELECT co_ano AS year, revision_id, sg_uf_ncm AS state,
           coalesce(sum(vl_fob) FILTER (is_own), 0)::BIGINT AS value_usd,
           coalesce(sum(vl_fob) FILTER (NOT is_own), 0)::BIGINT AS previous_usd
    FROM amounts WHERE vl_fob > 0 GROUP BY ALL
)
SELECT *, value_usd - previous_usd AS change_usd,
       CASE WHEN value_usd > 0 THEN rank() OVER (PARTITION BY year, revision_id ORDER BY value_usd DESC) END::INT
           AS state_rank
FROM compared
"""

SURGES_AFTER_REVISION = f"""
WITH {REVISED},
sides AS (SELECT *, false AS is_after FROM import_records UNION ALL BY NAME SELECT *, true AS is_after FROM revised),
ranked AS (
    SELECT is_after, co_ano AS year, sg_uf_ncm AS state, co_ncm AS ncm_code, sum(vl_fob) AS usd,
           rank() OVER (PARTITION BY is_after, co_ano, sg_uf_ncm ORDER BY sum(vl_fob) DESC) AS place
    FROM sides WHERE vl_fob > 0 GROUP BY is_after, co_ano, sg_uf_ncm, co_ncm
),
surges AS (
    SELECT t.*, 100 * ((t.usd - p.usd) / p.usd) AS growth_pct
    FROM ranked t JOIN ranked p ON t.is_after = p.is_after AND {PREVIOUS_YEAR_JOIN_CONDITION}
    WHERE t.usd >= 2 * p.usd AND t.place <= 10
)
SELECT year, state, ncm_code,
       CASE WHEN count(*) = 2 THEN 'confirmed' WHEN bool_or(is_after) THEN 'emerged' ELSE 'withdrawn' END AS status,
       max(growth_pct) FILTER (NOT is_after) AS first_growth_pct,
       max(growth_pct) FILTER (is_after) AS revised_growth_pct
FROM surges GROUP BY year, state, ncm_code
"""

GOLD_RUN_REPORTS = f"""
WITH {REVISED},
reloads AS (SELECT co_ano, row_number() OVER (ORDER BY co_ano)::INT AS reloaded_in FROM newest_revisions GROUP BY 1),
runs AS (SELECT 0 AS run_number UNION ALL SELECT reloaded_in FROM reloads),
held AS (
    SELECT run_number, co_ano, sg_uf_ncm, co_ncm, vl_fob
    FROM runs, import_records LEFT JOIN reloads USING (co_ano) WHERE coalesce(run_number < reloaded_in, true)
    UNION ALL
    SELECT run_number, co_ano, sg_uf_ncm, co_ncm, vl_fob
    FROM runs, newest_revisions JOIN reloads USING (co_ano) WHERE run_number >= reloaded_in
),
totals AS (
    SELECT run_number, report, co_ano AS year, sg_uf_ncm AS state, sum(vl_fob)::BIGINT AS value_usd
    FROM held, (VALUES ('race'), ('series')) reports(report)
    WHERE vl_fob > 0 AND (report = 'race' OR (co_ncm = '30043929' AND sg_uf_ncm = 'SP')) GROUP BY ALL
),
drawn AS (
    FROM totals
    QUALIFY row_number() OVER (PARTITION BY run_number, report, year ORDER BY value_usd DESC, state NULLS LAST) <= 10
)
SELECT run_number, report,
       row_number() OVER (chart ORDER BY year, value_usd DESC, state NULLS LAST)::INT AS chart_order,
       year, state, value_usd / if(report = 'race', 1e9, 1e6) AS total_usd,
       'US$ ' || if(report = 'race', {format_one_decimal("value_usd", 10**9, "B")}, {format_one_decimal("value_usd", 10**6, "M")})
           AS label,
       min(year) OVER chart || if(report = 'race', ' à ', '-') || max(year) OVER chart AS period
FROM drawn WINDOW chart AS (PARTITION BY run_number, report)
"""
