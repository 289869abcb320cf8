"""DuckDB reference queries for the jobs in ``ingestion``."""

from quayside.plans.common_sql import PRODUCTS

_LATIN_1 = "coalesce(array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(raw_line), '..')], ''), '')"


def _fields(line: str) -> str:
    return f"""[
        CASE WHEN regexp_full_match(field, '(?s)".*"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all({line} || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
    ]"""


def _field(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def _integer(text: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS {data_type}) END"


PARSED = f"""
headers AS (
    SELECT *, {_fields("header")} AS names,
           coalesce(list_has_all(names, ['CO_ANO', 'CO_MES', 'CO_NCM', 'CO_PAIS', 'SG_UF_NCM', 'VL_FOB']), false)
               AS complete
    FROM deliveries
),
decoded AS MATERIALIZED (SELECT line_id, delivery_id, {_LATIN_1} AS line_text FROM delivery_lines),
split AS MATERIALIZED (SELECT *, {_fields("line_text")} AS fields FROM decoded),
parsed AS MATERIALIZED (
    SELECT line_id, delivery_id, http_status,
           {_integer(_field("CO_ANO"), "INT")} AS co_ano,
           {_integer(_field("CO_MES"), "INT")} AS co_mes,
           {_field("CO_NCM")} AS co_ncm,
           {_field("CO_PAIS")} AS co_pais,
           {_field("SG_UF_NCM")} AS sg_uf_ncm,
           {_integer(_field("VL_FOB"), "BIGINT")} AS vl_fob,
           CASE WHEN NOT complete THEN 'header'
                WHEN len(fields) <> len(names) THEN 'fields'
                WHEN co_ano IS DISTINCT FROM file_year THEN 'year'
                WHEN (co_mes IS NULL AND {_field("CO_MES")} IS NOT NULL)
                  OR (vl_fob IS NULL AND {_field("VL_FOB")} IS NOT NULL) THEN 'number' END AS fault
    FROM split JOIN headers USING (delivery_id)
),
accepted AS (
    SELECT delivery_id, file_year FROM headers
    WHERE http_status = 200 AND complete AND delivery_id NOT IN (SELECT delivery_id FROM parsed WHERE fault IS NOT NULL)
),
held AS (SELECT max(delivery_id) AS delivery_id FROM accepted GROUP BY file_year),
loaded AS (SELECT * FROM parsed SEMI JOIN held USING (delivery_id) WHERE vl_fob > 0)"""

BRONZE_LANDING = """
WITH chosen AS (
    SELECT file_year AS year, max(delivery_id) FILTER (http_status = 200 AND header IS NOT NULL) AS delivery_id
    FROM deliveries GROUP BY file_year
)
SELECT year, 'IMP_' || year || '.csv' AS file_name,
       CASE WHEN chosen.delivery_id IS NULL THEN 'unavailable' ELSE 'landed' END AS status,
       chosen.delivery_id,
       CASE WHEN chosen.delivery_id IS NOT NULL THEN count(line_id) END AS line_count,
       CASE WHEN chosen.delivery_id IS NOT NULL THEN coalesce(sum(octet_length(raw_line)), 0) END::BIGINT AS line_bytes
FROM chosen LEFT JOIN delivery_lines ON delivery_lines.delivery_id = chosen.delivery_id
GROUP BY year, chosen.delivery_id
"""

YEARLY_INGESTION = f"""
WITH {PARSED}, {PRODUCTS}
SELECT co_ano AS year, co_mes AS month, sg_uf_ncm AS state, co_pais AS country_code, vl_fob AS value_usd,
       'IMPORT' AS flow_type, co_ncm AS ncm_code, ncm_description
FROM loaded LEFT JOIN products ON products.ncm_code = co_ncm
"""

FILES_TO_REPORTS = f"""
WITH {PARSED},
items AS (
    SELECT 'gold' AS report, co_ano AS year, co_ncm AS item, vl_fob, 1e6 AS unit FROM loaded WHERE sg_uf_ncm = 'SP'
    UNION ALL SELECT 'race', co_ano, sg_uf_ncm, vl_fob, 1e9 FROM loaded
    UNION ALL SELECT 'series', co_ano, co_ncm, vl_fob, 1e6 FROM loaded WHERE sg_uf_ncm = 'SP' AND co_ncm = '30043929'
)
SELECT report, year,
       row_number() OVER (PARTITION BY report, year ORDER BY sum(vl_fob) DESC, item NULLS LAST)::INT AS position,
       item, sum(vl_fob) / unit AS total_usd
FROM items GROUP BY report, year, item, unit
QUALIFY report <> 'race' OR position <= 10
"""

BRONZE_INSPECT = f"""
WITH {PARSED},
numbered AS (
    SELECT delivery_id, line_text, row_number() OVER (PARTITION BY delivery_id ORDER BY line_id)::INT AS position
    FROM decoded QUALIFY position <= 5
)
SELECT delivery_id, coalesce(position, 0) AS position, file_year AS year,
       array_to_string(names, ',') AS column_names, len(names)::INT AS column_count, line_text
FROM headers LEFT JOIN numbered USING (delivery_id)
WHERE http_status = 200 AND header IS NOT NULL
"""

DELIVERY_VALIDATION = f"""
WITH {PARSED}
SELECT delivery_id, file_year AS year,
       CASE WHEN headers.http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN delivery_id NOT IN (SELECT delivery_id FROM accepted) THEN 'refused'
            WHEN delivery_id IN (SELECT delivery_id FROM held) THEN 'current'
            ELSE 'superseded' END AS verdict,
       count(line_id) AS line_count,
       CASE WHEN headers.http_status = 200 AND complete THEN count(*) FILTER (fault = 'fields') END AS ragged_lines,
       CASE WHEN headers.http_status = 200 AND complete THEN count(*) FILTER (fault = 'year') END AS wrong_year_lines,
       CASE WHEN headers.http_status = 200 AND complete THEN count(*) FILTER (fault = 'number') END AS bad_number_lines
FROM headers LEFT JOIN parsed USING (delivery_id)
GROUP BY delivery_id, file_year, headers.http_status, complete
"""

BRONZE_SCAN_QUARANTINE = f"""
WITH {PARSED}
SELECT line_id, delivery_id, fault, co_ano, co_mes, co_ncm, co_pais, sg_uf_ncm, vl_fob
FROM parsed WHERE http_status = 200 AND fault IS NULL
UNION ALL BY NAME
SELECT line_id, delivery_id, fault FROM parsed WHERE http_status = 200 AND fault IS NOT NULL
"""

REDELIVERY_CHANGES = f"""
WITH {PARSED},
pairs AS (
    SELECT delivery_id, file_year AS year,
           lag(delivery_id) OVER (PARTITION BY file_year ORDER BY delivery_id) AS replaced_id
    FROM accepted QUALIFY replaced_id IS NOT NULL
),
records AS (SELECT delivery_id AS id, co_ano, co_mes, co_ncm, co_pais, sg_uf_ncm, vl_fob FROM parsed),
before AS (SELECT delivery_id, records.* EXCLUDE (id) FROM pairs JOIN records ON id = replaced_id),
after AS (SELECT delivery_id, records.* EXCLUDE (id) FROM pairs JOIN records ON id = delivery_id),
sorted AS (
    SELECT *, 'kept' AS fate FROM (FROM before INTERSECT ALL FROM after)
    UNION ALL SELECT *, 'removed' FROM (FROM before EXCEPT ALL FROM after)
    UNION ALL SELECT *, 'added' FROM (FROM after EXCEPT ALL FROM before)
)
SELECT delivery_id, year, replaced_id, count(*) FILTER (fate = 'kept') AS kept_records,
       count(*) FILTER (fate = 'removed') AS removed_records, count(*) FILTER (fate = 'added') AS added_records,
       coalesce(sum(vl_fob) FILTER (vl_fob > 0 AND fate <> 'added'), 0)::BIGINT AS previous_usd,
       coalesce(sum(vl_fob) FILTER (vl_fob > 0 AND fate <> 'removed'), 0)::BIGINT AS value_usd
FROM pairs LEFT JOIN sorted USING (delivery_id) GROUP BY ALL
"""
