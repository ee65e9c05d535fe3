-- Every distinct delivery with its status on 2024-04-01.
-- uses: parsed_deliveries
SELECT *, CASE WHEN due_at > 1711929600 THEN 'too_recent' ELSE status_when_due END AS status
FROM parsed_deliveries
