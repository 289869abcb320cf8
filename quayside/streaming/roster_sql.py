"""DuckDB reference query for the output of the streaming job in ``roster``."""

from quayside.plans.roster_sql import ROSTERS

STREAM_ROSTER_PRESENCE = f"""
WITH {ROSTERS},
sound AS (SELECT DISTINCT response_id, fetched_at, people FROM rosters WHERE outcome = 'ok'),
listed AS (
    SELECT response_id, fetched_at, place, person ->> 'name' AS name, person ->> 'craft' AS craft
    FROM (SELECT response_id, fetched_at, unnest(people) AS person, generate_subscripts(people, 1) AS place FROM sound)
)
SELECT name, first(craft ORDER BY fetched_at DESC, response_id DESC, place DESC) AS craft,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(DISTINCT response_id) AS response_count,
       bool_or(response_id = (SELECT response_id FROM sound ORDER BY fetched_at DESC, response_id DESC LIMIT 1))
           AS aboard
FROM listed WHERE name IS NOT NULL GROUP BY name
"""
