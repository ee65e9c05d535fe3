-- The subsets of teams that are played often enough.
-- uses: played_teams
SELECT array_to_string(members, '|') AS heroes, len(members) AS n_heroes,
    count(*) AS games, count(*) FILTER (won) AS wins, wins / games AS win_rate
FROM (
    SELECT won, list_filter(heroes, lambda hero, nth: mask & (1 << (nth - 1)) <> 0) AS members
    FROM (SELECT *, unnest(range(32)) AS mask FROM played_teams)
)
WHERE len(members) >= 2
GROUP BY members
HAVING games >= 3 AND games * 5000 >= (SELECT count(*) FROM played_teams)
