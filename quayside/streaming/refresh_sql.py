"""DuckDB reference queries for the output of the streaming jobs in ``refresh``."""

from quayside.plans.common_sql import PRODUCTS, REVISED
from quayside.plans.ingestion_sql import PARSED

REFRESH_INCREMENTAL = f"""
WITH {REVISED}, {PRODUCTS}
SELECT co_ano AS year, sg_uf_ncm AS state, co_ncm AS ncm_code, ncm_description, sum(vl_fob) / 1e6 AS total_usd
FROM revised LEFT JOIN products ON products.ncm_code = co_ncm
WHERE vl_fob > 0 AND sg_uf_ncm = 'SP' GROUP BY ALL
"""

STREAM_LANDED_FILES = f"""
WITH {PARSED}
SELECT co_ano AS year, sg_uf_ncm AS state, delivery_id, count(*) AS row_count, sum(vl_fob)::BIGINT AS value_usd
FROM loaded GROUP BY ALL
"""
