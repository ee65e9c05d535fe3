-- The matches whose valid deliveries disagree.
-- uses: judged_deliveries
WITH versions AS (
    SELECT match_id, ingest_seq, radiant_win,
        [list_sort(list_distinct(heroes[:5])), list_sort(list_distinct(heroes[6:]))] AS lineup
    FROM judged_deliveries WHERE status = 'ok'
), compared AS (
    SELECT *, lineup <> first(lineup) OVER in_order OR radiant_win <> first(radiant_win) OVER in_order AS differs
    FROM versions
    WINDOW in_order AS (PARTITION BY match_id ORDER BY ingest_seq)
)
SELECT match_id, count(*) AS deliveries, count(DISTINCT lineup) AS n_lineups,
    count(DISTINCT radiant_win) AS n_outcomes, min(ingest_seq) FILTER (differs) AS first_conflict_seq
FROM compared
GROUP BY match_id
HAVING bool_or(differs)
