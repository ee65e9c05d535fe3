-- Each hero's record with and without each ally.
-- uses: whole_rows
SELECT hero, ally, games, wins, wins / games AS win_rate,
    (all_wins - wins) / nullif(all_games - games, 0) AS win_rate_without
FROM (
    SELECT a.hero, b.hero AS ally, count(*) AS games, count(*) FILTER (a.won) AS wins
    FROM whole_rows AS a JOIN whole_rows AS b USING (match_id, radiant_team)
    WHERE a.hero <> b.hero
    GROUP BY ALL
)
JOIN (SELECT hero, count(*) AS all_games, count(*) FILTER (won) AS all_wins FROM whole_rows GROUP BY hero) USING (hero)
