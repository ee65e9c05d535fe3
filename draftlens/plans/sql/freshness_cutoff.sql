-- The deliveries that each walk passes before an id with a too-recent one.
-- uses: judged_deliveries, match_id_bounds
SELECT 'newer' AS direction, match_id, ingest_seq, status
FROM judged_deliveries WHERE match_id > (SELECT newest FROM match_id_bounds)
QUALIFY bool_and(status <> 'too_recent') OVER (ORDER BY match_id)
UNION ALL
SELECT 'older', match_id, ingest_seq, status
FROM judged_deliveries WHERE match_id < (SELECT oldest FROM match_id_bounds)
QUALIFY bool_and(status <> 'too_recent') OVER (ORDER BY match_id DESC)
