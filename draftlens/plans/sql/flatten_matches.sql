-- The players of every valid delivery.
-- uses: judged_deliveries
SELECT match_id, ingest_seq, slot, radiant_win, hero, list_contains(heroes[:5], hero) AS radiant_team
FROM (
    SELECT *, unnest(heroes) AS hero, generate_subscripts(heroes, 1) - 1 AS slot
    FROM judged_deliveries WHERE status = 'ok'
)
