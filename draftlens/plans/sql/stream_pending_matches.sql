-- The deliveries that were too recent on 2024-03-25, judged again a week later.
-- uses: judged_deliveries
SELECT match_id, ingest_seq, due_at, status,
    CASE status WHEN 'ok' THEN 'released' WHEN 'too_recent' THEN 'pending' ELSE 'rejected' END AS state
FROM judged_deliveries
WHERE due_at > 1711324800
