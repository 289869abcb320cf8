"""DuckDB CTEs over the input tables and SQL helpers shared by the expected-output queries."""

PRODUCTS = """
products AS (
    SELECT codigo_ncm AS ncm_code, descricao_ncm AS ncm_description
    FROM ncm_codes WHERE regexp_full_match(codigo_ncm, '[0-9]{8}')
)"""

RECORDS = """
records AS (
    SELECT co_ano AS year, co_mes AS month, sg_uf_ncm AS state, co_pais AS country_code,
           vl_fob AS value_usd, co_ncm AS ncm_code, kg_liquido
    FROM import_records WHERE vl_fob > 0
)"""

DATED_RECORDS = f"""{RECORDS},
dated AS (SELECT * FROM records WHERE month BETWEEN 1 AND 12)"""

TOTALS = f"""{RECORDS},
totals AS (
    SELECT year, state, ncm_code, sum(value_usd)::BIGINT AS value_usd, count(*) AS record_count
    FROM records GROUP BY ALL
)"""

RANKED = f"""{TOTALS},
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY year, state ORDER BY value_usd DESC)::INT AS product_rank,
           row_number() OVER (PARTITION BY year, state ORDER BY value_usd DESC, ncm_code NULLS LAST)::INT AS position
    FROM totals
)"""

STATE_RANKS = f"""{RECORDS},
state_ranks AS (
    SELECT year, state, sum(value_usd)::BIGINT AS value_usd,
           row_number() OVER (PARTITION BY year ORDER BY sum(value_usd) DESC, state NULLS LAST)::INT AS position
    FROM records GROUP BY year, state
)"""

# Joins a row ``t`` to the row ``p`` of the same state and product one year earlier.
PREVIOUS_YEAR_JOIN_CONDITION = "p.year = t.year - 1 AND p.state IS NOT DISTINCT FROM t.state AND p.ncm_code IS NOT DISTINCT FROM t.ncm_code"
GROWTH_PCT = "100 * ((t.value_usd - p.value_usd) / p.value_usd)"

REVISED = """
newest_revisions AS (
    SELECT * EXCLUDE (landed_at) FROM import_revisions
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY co_ano)
),
revised AS (
    SELECT * FROM newest_revisions
    UNION ALL BY NAME
    SELECT * FROM import_records WHERE co_ano NOT IN (SELECT co_ano FROM import_revisions)
)"""


def format_one_decimal(amount_expr: str, unit: int, suffix: str) -> str:
    """Build SQL that formats an amount in ``unit`` to one decimal, rounding half up with integer arithmetic."""
    tenths = f"(({amount_expr} + {unit // 20}) // {unit // 10})"
    return f"({tenths} // 10) || '.' || ({tenths} % 10) || '{suffix}'"


def format_magnitude(amount_expr: str) -> str:
    """Build SQL that abbreviates a positive amount as billions to one decimal, or whole millions if below 1B."""
    return f"""CASE WHEN {amount_expr} >= 1000000000 THEN {format_one_decimal(amount_expr, 10**9, "B")}
                    ELSE (({amount_expr} + 500000) // 1000000) || 'M' END"""


def to_utc(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"
