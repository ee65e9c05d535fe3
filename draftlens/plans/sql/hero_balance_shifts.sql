-- Each hero's clearest split of its matches into those before a day and the others.
-- uses: judged_deliveries
WITH games AS (
    SELECT make_timestamp(start_time * 1000000)::DATE AS day, radiant_win, heroes
    FROM judged_deliveries WHERE status = 'ok'
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY match_id)
), picks AS (
    SELECT day, hero, list_contains(heroes[:5], hero) = radiant_win AS won
    FROM (SELECT *, unnest(list_distinct(heroes)) AS hero FROM games)
), splits AS (
    SELECT hero, shift_day,
        count(*) FILTER (day < shift_day) AS games_before, count(*) FILTER (day < shift_day AND won) AS wins_before,
        count(*) FILTER (day >= shift_day) AS games_after, count(*) FILTER (day >= shift_day AND won) AS wins_after,
        coalesce(
            (wins_before / games_before - wins_after / games_after) ** 2
            / nullif(avg(won::INT) * (1 - avg(won::INT)) * (1 / games_before + 1 / games_after), 0),
            0
        ) AS chi2
    FROM picks JOIN (SELECT DISTINCT hero, day AS shift_day FROM picks) USING (hero)
    GROUP BY hero, shift_day
)
SELECT * FROM splits
WHERE games_before >= 30 AND games_after >= 30
QUALIFY row_number() OVER (PARTITION BY hero ORDER BY round(chi2, 6) DESC, shift_day) = 1
