-- The matches that lack five heroes a side or a single outcome.
SELECT match_id,
    count(*) FILTER (radiant_team) AS n_radiant,
    count(*) FILTER (NOT radiant_team) AS n_dire,
    count(DISTINCT radiant_win) > 1 AS mixed_outcome
FROM match_heroes
GROUP BY match_id
HAVING n_radiant <> 5 OR n_dire <> 5 OR mixed_outcome
