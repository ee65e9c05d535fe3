-- The ranking by side after every line, with a minus and a known name as an enemy.
-- uses: classify_picks, distinct_heroes, whole_rows
WITH picks AS (
    SELECT session_id, seq AS picked_at, hero, role = 'ally' AS is_ally FROM classify_picks WHERE hero IS NOT NULL
    UNION
    SELECT session_id, seq, lower(token)[2:], false FROM pick_events
    WHERE token[1] = '-' AND lower(token)[2:] IN (FROM distinct_heroes)
), picked AS (
    SELECT DISTINCT session_id, seq, picks.hero, is_ally
    FROM classify_picks JOIN picks USING (session_id)
    WHERE role <> 'skip' AND picked_at <= seq
), relevant AS (
    SELECT DISTINCT session_id, seq, match_id, radiant_team = is_ally AS radiant_team
    FROM picked JOIN whole_rows USING (hero)
), records AS (
    SELECT session_id, seq, hero, count(*) AS games, count(*) FILTER (won) AS wins, wins / games AS win_rate
    FROM relevant JOIN whole_rows USING (match_id, radiant_team) ANTI JOIN picked USING (session_id, seq, hero)
    GROUP BY session_id, seq, hero
)
SELECT *, row_number() OVER (PARTITION BY session_id, seq ORDER BY win_rate DESC, games DESC, hero) AS pos FROM records
