"""DuckDB reference queries for the jobs in ``steps``."""

from quayside.plans.common_sql import (
    PRODUCTS,
    RANKED,
    RECORDS,
    STATE_RANKS,
    TOTALS,
    format_magnitude,
    format_one_decimal,
)
from quayside.plans.ingestion_sql import PARSED
from quayside.plans.layers_sql import (
    GOLD_REQUESTED_RUNS,
    PRODUCT_SERIES,
    SILVER_IMPORTS,
)
from quayside.plans.roster_sql import ROSTER_MESSAGES, ROSTERS

_BRONZE_COLUMNS = "co_ano, co_mes, co_ncm, co_pais, sg_uf_ncm, vl_fob"
_CLEAN_COLUMNS = "year, month, state, country_code, value_usd, ncm_code"
_COUNT_AND_SUM_COLUMNS = "count(*) AS record_count, sum(value_usd)::BIGINT AS value_usd"
_LEGEND = """
legend AS (
    SELECT state, (row_number() OVER (ORDER BY state NULLS LAST) - 1)::INT AS category_index,
           count(*) OVER () AS category_count, category_index / category_count AS palette_position
    FROM (SELECT DISTINCT state FROM records)
)"""

SCAN_BRONZE_YEARS = f"WITH {PARSED} SELECT {_BRONZE_COLUMNS} FROM parsed SEMI JOIN held USING (delivery_id)"

SCAN_DELIMITED = f"WITH {PARSED} SELECT {_BRONZE_COLUMNS}, delivery_id FROM parsed SEMI JOIN accepted USING (delivery_id)"

UNION_YEARS = SILVER_IMPORTS

INSPECT_SOURCE = f"""
WITH {PARSED},
starts AS (
    SELECT delivery_id, array_to_string(list(line_text ORDER BY line_id)[:5], chr(10)) AS first_lines
    FROM decoded GROUP BY delivery_id
)
SELECT delivery_id, array_to_string(names, ',') AS column_names, coalesce(first_lines, '') AS first_lines
FROM headers LEFT JOIN starts USING (delivery_id) WHERE http_status = 200 AND header IS NOT NULL
"""

SAMPLE_ROWS = "SELECT * FROM import_records ORDER BY ALL NULLS LAST LIMIT 5"

WRITE_YEAR = f"WITH {RECORDS} SELECT year, {_COUNT_AND_SUM_COLUMNS} FROM records WHERE year = 2025 GROUP BY year"

SCAN_YEAR = f"SELECT * FROM ({SILVER_IMPORTS}) WHERE year = 2025"

SCAN_ALL_YEARS = (
    f"WITH {RECORDS} SELECT year, {_COUNT_AND_SUM_COLUMNS} FROM records GROUP BY year"
)

STATE_PRODUCT_RANKING = f"""
WITH {RANKED}, {PRODUCTS}
SELECT year, state, ncm_code, ncm_description, value_usd / 1e6 AS total_usd, position, value_usd
FROM ranked LEFT JOIN products USING (ncm_code) WHERE state = 'SP'
"""

WRITE_YEAR_SORTED = f"SELECT * FROM ({STATE_PRODUCT_RANKING}) WHERE year = 2025"

FILTER_POSITIVE_VALUE = "SELECT * FROM import_records WHERE vl_fob > 0"

PROJECT_RENAME = """
SELECT co_ano AS year, co_mes AS month, sg_uf_ncm AS state, co_pais AS country_code,
       vl_fob AS value_usd, co_ncm AS ncm_code
FROM import_records
"""

TAG_FLOW = f"WITH {RECORDS} SELECT {_CLEAN_COLUMNS}, 'IMPORT' AS flow_type FROM records"

FILTER_LEAF_CODES = "FROM ncm_codes WHERE regexp_full_match(codigo_ncm, '[0-9]{8}')"

LOAD_PRODUCT_DIMENSION = f"WITH {PRODUCTS} FROM products"

ENRICH_PRODUCTS = f"""
SELECT ncm_code, year, month, state, country_code, value_usd, ncm_description FROM ({SILVER_IMPORTS})
"""

CODE_TO_STRING = f"WITH {RECORDS} SELECT replace(ncm_code, '.', '') AS ncm_code, {_COUNT_AND_SUM_COLUMNS} FROM records GROUP BY 1"

FILTER_STATE = f"WITH {RECORDS} SELECT {_CLEAN_COLUMNS} FROM records WHERE state = 'SP'"

FILTER_PRODUCT = (
    f"WITH {RECORDS} SELECT {_CLEAN_COLUMNS} FROM records WHERE ncm_code = '30043929'"
)

FILTER_YEAR = f"WITH {STATE_RANKS} SELECT year, state, value_usd FROM state_ranks WHERE year = 2025"

EMPTY_RESULT = f"FROM ({PRODUCT_SERIES}) WHERE false"

RESOLVE_YEAR = f"SELECT run_id, year FROM ({GOLD_REQUESTED_RUNS})"

PRODUCT_TOTALS = f"""
SELECT year, state, ncm_code, max(ncm_description) AS ncm_description, sum(value_usd)::BIGINT AS value_usd
FROM ({SILVER_IMPORTS}) GROUP BY year, state, ncm_code
"""

_YEARLY_TOTAL_COLUMNS = "year, sum(value_usd)::BIGINT AS value_usd, sum(value_usd) / 1e6 AS total_usd_millions"

YEARLY_TOTALS = f"WITH {RECORDS} SELECT {_YEARLY_TOTAL_COLUMNS} FROM records WHERE state = 'SP' GROUP BY year"

SORT_ASCENDING = f"WITH {RECORDS} SELECT {_YEARLY_TOTAL_COLUMNS} FROM records GROUP BY year ORDER BY year"

SCALE_UNITS = f"""
WITH {STATE_RANKS}
SELECT year, state, value_usd, value_usd / 1e6 AS millions, value_usd / 1e9 AS billions FROM state_ranks
"""

SORT_RANKING = f"WITH {STATE_RANKS} SELECT * FROM state_ranks ORDER BY year, position"

TOP_K_PER_YEAR = f"WITH {STATE_RANKS} SELECT * FROM state_ranks WHERE position <= 10"

REVERSE_TOP_K = f"""
SELECT *, (row_number() OVER (PARTITION BY year ORDER BY position DESC) - 1)::INT AS bar_index FROM ({TOP_K_PER_YEAR})
"""

DISTINCT_VALUES = f"WITH {RECORDS} SELECT DISTINCT state FROM records"

COUNT_CATEGORIES = f"SELECT count(*) AS category_count FROM ({DISTINCT_VALUES})"

CATEGORY_INDEX = f"WITH {RECORDS}, {_LEGEND} SELECT * FROM legend"

ATTACH_CATEGORY_INDEX = f"""
WITH {STATE_RANKS}, {_LEGEND}
SELECT r.*, category_index, palette_position
FROM state_ranks r JOIN legend ON legend.state IS NOT DISTINCT FROM r.state WHERE position <= 10
"""

PERIOD_BOUNDS = f"""
WITH {RECORDS}
SELECT state, min(year) AS first_year, max(year) AS last_year FROM records GROUP BY state
"""

PERIOD_LABEL = (
    f"SELECT state, first_year || '-' || last_year AS period FROM ({PERIOD_BOUNDS})"
)

MAGNITUDE_LABEL = f"""
WITH {TOTALS}
SELECT year, state, ncm_code, value_usd, {format_magnitude('value_usd')} AS label FROM totals
"""

CURRENCY_LABEL = f"""
WITH {TOTALS}
SELECT year, state, ncm_code,
       'US$ ' || {format_one_decimal("value_usd", 10**6, "M")} AS in_millions,
       'US$ ' || {format_one_decimal("value_usd", 10**9, "B")} AS in_billions
FROM totals
"""

JSON_WITH_FALLBACK = f"""
WITH {ROSTERS}
SELECT response_id, outcome, number, len(people)::INT AS people_count FROM rosters
"""

EXTRACT_JSON = f"SELECT response_id, number, people_count FROM ({JSON_WITH_FALLBACK}) WHERE outcome = 'ok'"

EXPLODE_RECORDS = f"SELECT response_id, craft, name FROM ({ROSTER_MESSAGES})"

RECORD_MESSAGE = f"SELECT DISTINCT craft, name, message FROM ({ROSTER_MESSAGES})"
