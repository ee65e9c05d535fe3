-- The requested matches that are neither stored nor validly delivered.
-- uses: judged_deliveries
SELECT match_id, count(*) OVER (PARTITION BY match_id) AS attempts,
    ingest_seq AS last_seq, status AS last_status, error AS last_error
FROM judged_deliveries
WHERE match_id NOT IN (SELECT match_id FROM match_heroes)
    AND match_id NOT IN (SELECT match_id FROM judged_deliveries WHERE status = 'ok')
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY match_id)
