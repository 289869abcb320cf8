"""DuckDB reference query for the job in ``provenance``."""

from quayside.plans.common_sql import REVISED
from quayside.plans.ingestion_sql import PARSED

YEAR_PROVENANCE = f"""
WITH {PARSED}, {REVISED},
offered AS (
    SELECT 1 AS load, co_ano AS year, 'records' AS source, NULL::BIGINT AS version, sg_uf_ncm, vl_fob
    FROM import_records
    UNION ALL
    SELECT unnest([2, 4]), co_ano, 'revision', revision_id, sg_uf_ncm, vl_fob FROM newest_revisions
    UNION ALL
    SELECT 3, file_year, 'file', delivery_id, sg_uf_ncm, vl_fob
    FROM held JOIN accepted USING (delivery_id) LEFT JOIN loaded USING (delivery_id)
),
publications AS (
    SELECT load, year, source, version,
           count(*) FILTER (vl_fob > 0) AS silver_rows,
           coalesce(sum(vl_fob) FILTER (vl_fob > 0), 0)::BIGINT AS silver_usd,
           coalesce(sum(vl_fob) FILTER (vl_fob > 0 AND sg_uf_ncm = 'SP'), 0) / 1e6 AS gold_usd_millions
    FROM offered GROUP BY ALL
)
SELECT load_number, year, source, version, silver_rows, silver_usd, gold_usd_millions
FROM (SELECT unnest([1, 2, 3, 4]) AS load_number) JOIN publications ON load <= load_number
QUALIFY load = max(load) OVER (PARTITION BY load_number, year)
"""
