-- Each session's final lists, with a minus and a known name as an enemy.
-- uses: classify_picks, distinct_heroes
WITH picks AS (
    SELECT * FROM classify_picks WHERE role IN ('ally', 'enemy')
    UNION
    SELECT session_id, seq, 'enemy', lower(token)[2:] FROM pick_events
    WHERE token[1] = '-' AND lower(token)[2:] IN (FROM distinct_heroes)
)
SELECT session_id, max(seq) AS last_seq,
    count(*) FILTER (role = 'enemy') AS n_enemies, count(*) FILTER (role = 'ally') AS n_allies,
    coalesce(string_agg(hero, '|' ORDER BY seq) FILTER (role = 'enemy'), '') AS enemies,
    coalesce(string_agg(hero, '|' ORDER BY seq) FILTER (role = 'ally'), '') AS allies
FROM picks
GROUP BY session_id
