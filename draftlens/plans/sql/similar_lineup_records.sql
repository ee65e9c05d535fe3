-- Each line-up's record, and that of the teams that share at least four of its heroes.
-- uses: played_teams
WITH cores AS (
    SELECT *, list_filter(heroes, lambda hero: hero <> left_out) AS core
    FROM (SELECT *, unnest(heroes) AS left_out FROM played_teams)
), near AS (
    SELECT DISTINCT own.heroes, team.match_id, team.radiant_team, team.won, own.heroes = team.heroes AS same
    FROM (SELECT DISTINCT heroes, core FROM cores) AS own JOIN cores AS team USING (core)
)
SELECT heroes[1] AS hero_1, heroes[2] AS hero_2, heroes[3] AS hero_3, heroes[4] AS hero_4, heroes[5] AS hero_5,
    count(*) FILTER (same) AS games, count(*) FILTER (same AND won) AS wins,
    count(*) AS near_games, count(*) FILTER (won) AS near_wins
FROM near
GROUP BY heroes
