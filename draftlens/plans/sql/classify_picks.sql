-- The role and hero of every distinct pick-prompt line.
-- uses: distinct_heroes
WITH lines AS (
    SELECT *, CASE
        WHEN coalesce(token, '') = '' THEN 'skip'
        WHEN token[1] = '+' AND token[2:] IN (FROM distinct_heroes) THEN 'ally'
        WHEN token[1] IN ('+', '-') THEN 'noop'
        WHEN token IN (FROM distinct_heroes) THEN 'ally'
        ELSE 'enemy'
    END AS role
    FROM (SELECT DISTINCT session_id, seq, lower(token) AS token FROM pick_events)
)
SELECT session_id, seq, role,
    CASE
        WHEN role = 'enemy' OR (role = 'ally' AND token[1] = '+') THEN token[2:]
        WHEN role = 'ally' THEN token
    END AS hero
FROM lines
