-- Deliveries per hour and status, each judged as of its own fetch.
-- uses: parsed_deliveries
SELECT *, deliveries / sum(deliveries) OVER (PARTITION BY hour_start) AS share
FROM (
    SELECT floor(fetched / 3600)::BIGINT * 3600 AS hour_start,
        CASE WHEN due_at > fetched THEN 'too_recent' ELSE status_when_due END AS status,
        count(*) AS deliveries, count(DISTINCT match_id) AS matches
    FROM parsed_deliveries
    GROUP BY ALL
)
