-- Each hero's record per week, from the first valid delivery of every match.
-- uses: judged_deliveries
WITH games AS (
    SELECT date_trunc('week', make_timestamp(start_time * 1000000))::DATE AS week_start, radiant_win, heroes
    FROM judged_deliveries WHERE status = 'ok'
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY match_id)
), weekly AS (
    SELECT week_start, hero, count(*) AS picks,
        count(*) FILTER (list_contains(heroes[:5], hero) = radiant_win) AS wins, wins / picks AS win_rate
    FROM (SELECT *, unnest(list_distinct(heroes)) AS hero FROM games)
    GROUP BY week_start, hero
)
SELECT weekly.*, weekly.picks / matches AS pick_rate, earlier.win_rate AS prev_win_rate
FROM weekly
JOIN (SELECT week_start, count(*) AS matches FROM games GROUP BY week_start) USING (week_start)
LEFT JOIN weekly AS earlier ON earlier.hero = weekly.hero AND earlier.week_start = weekly.week_start - 7
