-- Each hero's record against each other, compared with its usual win rate.
-- uses: whole_rows
SELECT name, other, games, wins, 100 * (wins / games - usual_rate) AS adv
FROM (
    SELECT a.hero AS name, b.hero AS other, count(*) AS games, count(*) FILTER (a.won) AS wins
    FROM whole_rows AS a JOIN whole_rows AS b USING (match_id)
    WHERE a.radiant_team <> b.radiant_team
    GROUP BY ALL
)
JOIN (SELECT hero AS name, count(*) FILTER (won) / count(*) AS usual_rate FROM whole_rows GROUP BY hero) USING (name)
