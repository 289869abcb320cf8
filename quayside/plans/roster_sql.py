"""DuckDB SQL equivalents of the ``roster`` jobs."""

ROSTERS = """
documents AS MATERIALIZED (SELECT *, try_cast(body AS JSON) AS document FROM roster_responses),
judged AS (
    SELECT response_id, fetched_at, document,
           CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'fetch_failed'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN json_type(document, '$.number') IN ('BIGINT', 'UBIGINT')
                 AND try_cast(document ->> '$.number' AS BIGINT) IS NOT NULL
                 AND json_type(document, '$.people') = 'ARRAY'
                 AND list_has_all(['OBJECT'], json_type(document, '$.people[*]')) THEN 'ok'
                ELSE 'bad_fields' END AS outcome
    FROM documents
),
rosters AS (
    SELECT response_id, fetched_at, outcome,
           CASE WHEN outcome = 'ok' THEN document
               ELSE '{"number": 1, "people": [{"craft": "Spare", "name": "Zed"}]}' END AS roster,
           (roster ->> '$.number')::BIGINT AS number, json_extract(roster, '$.people[*]') AS people
    FROM judged
)"""

ROSTER_MESSAGES = f"""
WITH {ROSTERS}
SELECT response_id, number, person ->> 'craft' AS craft, person ->> 'name' AS name,
       name || ' is currently in space flying on the ' || craft || '! Hello! :)' AS message
FROM (SELECT response_id, number, unnest(people) AS person FROM rosters)
"""

ROSTER_DOCUMENTS = f"""
WITH {ROSTERS}
SELECT DISTINCT response_id, outcome, number, len(people)::INT AS people_count, number = len(people) AS count_agrees
FROM rosters
"""
