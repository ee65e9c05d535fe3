-- The next 100,000 ids in each direction after both walks, with their earlier deliveries.
-- uses: ingest_both_directions, judged_deliveries
WITH ids AS (
    SELECT 'newer' AS direction, range AS step, (SELECT max(match_id) FROM ingest_both_directions) + range AS match_id
    FROM range(1, 100001)
    UNION ALL
    SELECT 'older', range, (SELECT min(match_id) FROM ingest_both_directions) - range FROM range(1, 100001)
)
SELECT direction, step, match_id, count(ingest_seq) AS attempts, arg_max(status, ingest_seq) AS last_status
FROM ids LEFT JOIN judged_deliveries USING (match_id)
WHERE match_id >= 0
GROUP BY ALL
