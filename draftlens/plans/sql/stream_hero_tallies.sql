-- Picks and wins per hero over the first delivered row of every match and hero.
-- uses: load_match_files
SELECT hero, count(*) AS picks, count(*) FILTER (radiant_win = radiant_team) AS wins, wins / picks AS win_rate
FROM load_match_files
GROUP BY hero
