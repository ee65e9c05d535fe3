-- Each hero's record by side and overall.
SELECT hero, CASE radiant_team WHEN true THEN 'radiant' WHEN false THEN 'dire' ELSE 'all' END AS side,
    count(*) AS picks, count(*) FILTER (won) AS wins, wins / picks AS win_rate,
    picks / (SELECT count(DISTINCT match_id) FROM match_heroes) AS pick_rate
FROM (SELECT *, radiant_win = radiant_team AS won FROM match_heroes)
GROUP BY GROUPING SETS ((hero, radiant_team), (hero))
