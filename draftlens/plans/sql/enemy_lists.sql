-- Every distinct counter-prompt line with its round and the round's enemies so far.
-- uses: hero_catalog
WITH lines AS (
    SELECT DISTINCT session_id, seq, CASE WHEN token IN (SELECT hero FROM hero_catalog) THEN token END AS hero
    FROM counter_events
), in_rounds AS (
    SELECT *, count(hero) OVER (
        PARTITION BY session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) // 5 AS round
    FROM lines
)
SELECT session_id, seq, round,
    coalesce(list(hero) FILTER (hero IS NOT NULL) OVER (PARTITION BY session_id, round ORDER BY seq), []) AS enemies
FROM in_rounds
