-- The pick ranking after every line.
-- uses: pick_lists
WITH picked AS (
    SELECT session_id, seq, unnest(enemies) AS hero, true AS radiant_win FROM pick_lists
    UNION
    SELECT session_id, seq, unnest(allies), false FROM pick_lists
), qualifying AS (
    SELECT DISTINCT session_id, seq, match_id FROM picked JOIN match_heroes USING (hero, radiant_win)
)
SELECT session_id, seq, hero, count(*) AS wins,
    row_number() OVER (PARTITION BY session_id, seq ORDER BY count(*), hero) AS pos
FROM qualifying JOIN match_heroes USING (match_id) ANTI JOIN picked USING (session_id, seq, hero)
WHERE radiant_win = radiant_team
GROUP BY session_id, seq, hero
