"""DuckDB SQL for the expected output of the ``codes`` jobs."""

from quayside.plans.common_sql import PRODUCTS, RANKED, RECORDS, TOTALS

_HEADINGS = "headings AS (SELECT * FROM ncm_codes WHERE regexp_full_match(codigo_ncm, '[0-9]{2,7}'))"
_LINKS = """
links AS (
    SELECT DISTINCT old_code, new_code FROM ncm_successions WHERE old_code IS NOT NULL AND new_code IS NOT NULL
)"""

UNMATCHED_CODES = f"""
WITH {RECORDS}, {PRODUCTS}, {_HEADINGS},
unmatched AS (
    SELECT ncm_code, count(*) AS record_count, sum(value_usd)::BIGINT AS value_usd, min(year) AS first_year,
           max(year) AS last_year
    FROM records ANTI JOIN products USING (ncm_code) GROUP BY ncm_code
)
SELECT unmatched.*, codigo_ncm AS heading_code, descricao_ncm AS heading_description
FROM unmatched LEFT JOIN headings ON starts_with(ncm_code, codigo_ncm)
QUALIFY row_number() OVER (PARTITION BY ncm_code ORDER BY length(codigo_ncm) DESC) = 1
"""

NCM_CODE_REPAIR = f"""
WITH {RECORDS},
spellings AS (
    SELECT ncm_code AS co_ncm, regexp_replace(ncm_code, '[. ]', '', 'g') AS plain,
           count(*) AS record_count, sum(value_usd)::BIGINT AS value_usd
    FROM records WHERE ncm_code IS NOT NULL GROUP BY ncm_code
)
SELECT co_ncm,
       CASE WHEN regexp_full_match(plain, '[0-9]{{7}}') THEN '0' || plain
            WHEN regexp_full_match(plain, '[0-9]{{8}}') THEN plain END AS repaired_code,
       regexp_replace(repaired_code, '(....)(..)(..)', '\\1.\\2.\\3') AS display_code,
       CASE WHEN repaired_code IS NULL THEN 'malformed'
            WHEN repaired_code NOT IN (SELECT codigo_ncm FROM ncm_codes) THEN 'unknown'
            WHEN repaired_code = co_ncm THEN 'matched' ELSE 'recovered' END AS status,
       record_count, value_usd
FROM spellings
"""

NOMENCLATURE_ROLLUP = f"""
WITH {RECORDS},
levels AS (
    SELECT year, state, ncm_code[:digits] AS code, digits, sum(value_usd)::BIGINT AS value_usd,
           count(DISTINCT ncm_code) AS product_count
    FROM records, (VALUES (0), (2), (4), (6), (8)) AS lengths(digits)
    WHERE regexp_full_match(ncm_code, '[0-9]{{8}}') GROUP BY ALL
)
SELECT c.year, c.state, c.code, c.digits, descricao_ncm AS description, c.value_usd, c.product_count,
       c.value_usd / p.value_usd AS share_of_parent
FROM levels c
JOIN levels p ON p.year = c.year AND p.state IS NOT DISTINCT FROM c.state AND p.code = left(c.code, -2) AND c.digits > 0
LEFT JOIN ncm_codes ON codigo_ncm = c.code
"""

GENERIC_PRODUCT_PATHS = f"""
WITH {RANKED},
cleaned AS (
    SELECT codigo_ncm AS code, trim(descricao_ncm, ' -') AS wording,
           regexp_full_match(wording, '[Oo][Uu][Tt][Rr][OoAa][Ss]') AS is_generic
    FROM ncm_codes
),
paths AS (
    SELECT g.code, arg_max(a.code, length(a.code)) AS context_code,
           string_agg(a.wording, ' > ' ORDER BY length(a.code)) AS path
    FROM (SELECT code FROM cleaned WHERE is_generic AND regexp_full_match(code, '[0-9]{{8}}')) g
    LEFT JOIN (SELECT * FROM cleaned WHERE regexp_full_match(code, '[0-9]{{2,7}}') AND wording <> ''
        AND NOT is_generic) a
      ON starts_with(g.code, a.code)
    GROUP BY g.code
)
SELECT year, ncm_code, value_usd / 1e6 AS total_usd, product_rank, context_code, path
FROM ranked JOIN paths ON code = ncm_code WHERE state = 'SP'
"""

KEYWORD_PRODUCT_SERIES = f"""
WITH {TOTALS},
matching AS (
    SELECT codigo_ncm FROM ncm_codes
    WHERE regexp_full_match(codigo_ncm, '[0-9]{{2,8}}')
      AND regexp_matches(lower(strip_accents(descricao_ncm)), '(^|[^\\pL0-9])oleo($|[^\\pL0-9])')
)
SELECT year, state, count(*) AS product_count, sum(value_usd) / 1e6 AS total_usd_millions
FROM totals SEMI JOIN matching ON starts_with(ncm_code, codigo_ncm)
WHERE regexp_full_match(ncm_code, '[0-9]{{8}}') GROUP BY ALL
"""

CURRENT_CODES = f"""
WITH RECURSIVE {RECORDS}, {PRODUCTS}, {_LINKS},
starts AS (
    SELECT ncm_code, sum(value_usd)::BIGINT AS value_usd FROM records ANTI JOIN products USING (ncm_code) GROUP BY ALL
),
walks(ncm_code, reached, hops) AS (
    SELECT ncm_code, ncm_code, 0 FROM starts
    UNION
    SELECT walks.ncm_code, new_code, hops + 1 FROM walks JOIN links ON old_code = reached
    WHERE reached NOT IN (SELECT ncm_code FROM products) AND hops < (SELECT count(*) FROM links)
)
SELECT walks.ncm_code, reached AS current_code, min(hops) AS hops,
       count(*) OVER (PARTITION BY walks.ncm_code)::INT AS successor_count, value_usd
FROM walks JOIN starts USING (ncm_code) WHERE reached IN (SELECT ncm_code FROM products)
GROUP BY walks.ncm_code, reached, value_usd
"""

PRODUCT_FAMILY_SERIES = f"""
WITH RECURSIVE {TOTALS}, {_LINKS},
both_ways AS (SELECT old_code AS a, new_code AS b FROM links UNION SELECT new_code, old_code FROM links),
relatives(ncm_code, relative) AS (
    SELECT DISTINCT ncm_code, ncm_code FROM totals WHERE ncm_code IS NOT NULL
    UNION
    SELECT ncm_code, b FROM relatives JOIN both_ways ON a = relative
),
families AS (
    SELECT ncm_code, min(relative) AS family_code, count(*)::INT AS family_size FROM relatives GROUP BY ncm_code
)
SELECT state, family_code, year, family_size, count(*)::INT AS codes_used, sum(value_usd) / 1e6 AS total_usd_millions
FROM totals JOIN families USING (ncm_code) GROUP BY ALL
"""

MISTYPED_CODES = f"""
WITH {RECORDS}, {PRODUCTS},
imported AS (SELECT ncm_code, count(*) AS record_count, sum(value_usd)::BIGINT AS value_usd FROM records GROUP BY ALL),
unlisted AS (FROM imported ANTI JOIN products USING (ncm_code) WHERE regexp_full_match(ncm_code, '[0-9]{{8}}')),
slips AS (
    SELECT DISTINCT u.*, unnest([
        ncm_code[:place - 1] || digit || ncm_code[place + 1:],
        ncm_code[:place - 1] || reverse(ncm_code[place:place + 1]) || ncm_code[place + 2:]
    ]) AS suggested_code
    FROM unlisted u, range(1, 9) places(place), range(10) digits(digit)
)
SELECT s.*, ncm_description AS suggested_description, coalesce(i.record_count, 0) AS suggested_records,
       row_number() OVER (PARTITION BY s.ncm_code ORDER BY suggested_records DESC, suggested_code)::INT AS position
FROM slips s JOIN products p ON p.ncm_code = suggested_code LEFT JOIN imported i ON i.ncm_code = suggested_code
"""
