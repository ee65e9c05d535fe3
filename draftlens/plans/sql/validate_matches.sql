-- The status of every delivery.
-- uses: judged_deliveries
SELECT match_id, ingest_seq, status FROM judged_deliveries
