"""DuckDB SQL for the expected output of the ``dimension`` jobs."""

from quayside.plans.common_sql import DATED_RECORDS, PRODUCTS, RECORDS, to_utc

SNAPSHOT_PRODUCTS = """
payloads AS MATERIALIZED (SELECT fetched_at, try_cast(payload AS JSON) AS document FROM ncm_snapshots),
entries AS (
    SELECT fetched_at, replace(document ->> '$.codigo_ncm', '.', '') AS ncm_code,
           document ->> '$.descricao_ncm' AS wording
    FROM payloads WHERE regexp_full_match(ncm_code, '[0-9]{8}')
),
fetched AS (
    SELECT fetched_at, ncm_code, max(wording) AS wording, count(*) AS entry_count,
           count(DISTINCT wording) > 1 AS conflicting
    FROM entries GROUP BY ALL
),
newest AS (SELECT * FROM fetched WHERE fetched_at = (SELECT max(fetched_at) FROM ncm_snapshots))"""

PRODUCT_DIMENSION_LOAD = f"""
WITH {SNAPSHOT_PRODUCTS}
SELECT ncm_code AS co_ncm, wording AS no_ncm_por, entry_count, conflicting FROM newest
"""

PRODUCT_DIMENSION_UPSERT = f"""
WITH {SNAPSHOT_PRODUCTS}, {PRODUCTS}
SELECT coalesce(p.ncm_code, n.ncm_code) AS ncm_code, coalesce(wording, p.ncm_description) AS ncm_description,
       CASE WHEN p.ncm_code IS NULL THEN 'inserted'
            WHEN n.ncm_code IS NULL THEN 'retained'
            WHEN wording IS NOT NULL AND wording IS DISTINCT FROM p.ncm_description THEN 'updated'
            ELSE 'unchanged' END AS action
FROM products p FULL JOIN newest n ON p.ncm_code = n.ncm_code
"""

PRODUCT_DIMENSION_HISTORY = f"""
WITH {SNAPSHOT_PRODUCTS},
fetches AS (
    SELECT fetched_at, row_number() OVER (ORDER BY fetched_at) AS turn
    FROM (SELECT DISTINCT fetched_at FROM ncm_snapshots)
),
islands AS (
    SELECT *, turn - row_number() OVER (PARTITION BY ncm_code, wording ORDER BY turn) AS island
    FROM fetched JOIN fetches USING (fetched_at)
),
runs AS (
    SELECT ncm_code, wording, min(fetched_at) AS valid_from, max(turn) AS last_turn
    FROM islands GROUP BY ncm_code, wording, island
)
SELECT ncm_code, row_number() OVER (PARTITION BY ncm_code ORDER BY valid_from)::INT AS version,
       wording AS ncm_description, valid_from, fetches.fetched_at AS valid_to
FROM runs LEFT JOIN fetches ON turn = last_turn + 1
"""

SILVER_REDESCRIBE = f"""
WITH {RECORDS}, {PRODUCTS}, {SNAPSHOT_PRODUCTS}
SELECT year, ncm_code, ncm_description AS old_description, wording AS new_description,
       count(*) AS row_count, sum(value_usd)::BIGINT AS value_usd
FROM records JOIN newest USING (ncm_code) LEFT JOIN products USING (ncm_code)
WHERE wording IS NOT NULL AND wording IS DISTINCT FROM ncm_description
GROUP BY ALL
"""

DESCRIPTIONS_AS_OF = f"""
WITH {DATED_RECORDS}, {SNAPSHOT_PRODUCTS},
months AS (SELECT year, month, ncm_code, sum(value_usd)::BIGINT AS value_usd FROM dated GROUP BY ALL)
SELECT m.*, fetched_at AS described_at, wording AS ncm_description
FROM months m LEFT JOIN fetched f
  ON f.ncm_code = m.ncm_code
      AND year({to_utc("fetched_at")}) * 12 + month({to_utc("fetched_at")}) <= m.year::BIGINT * 12 + m.month
QUALIFY row_number() OVER (PARTITION BY m.year, m.month, m.ncm_code ORDER BY fetched_at DESC) = 1
"""

REPEATED_CODE_INFLATION = f"""
WITH {RECORDS}, {SNAPSHOT_PRODUCTS},
listed AS (SELECT * FROM entries WHERE fetched_at = (SELECT max(fetched_at) FROM ncm_snapshots)),
own AS (
    SELECT year, ncm_code, count(*) AS record_count, sum(value_usd) AS value_usd
    FROM records WHERE state = 'SP' GROUP BY ALL
),
joined AS (
    SELECT year, r.ncm_code, count(listed.ncm_code) AS matches, max(wording) AS wording, sum(value_usd) AS value_usd
    FROM records r LEFT JOIN listed ON listed.ncm_code = r.ncm_code WHERE state = 'SP' GROUP BY ALL
)
SELECT own.year, own.ncm_code, matches // record_count AS entry_count, wording AS ncm_description,
       joined.value_usd / 1e6 AS total_usd, own.value_usd / 1e6 AS true_total_usd
FROM own JOIN joined ON own.year = joined.year AND own.ncm_code IS NOT DISTINCT FROM joined.ncm_code
"""
