-- The stored table with every broken match replaced from its first clean delivery, if it has one.
-- uses: audit_match_store, flatten_matches
WITH replacements AS (
    SELECT * FROM (
        SELECT * FROM flatten_matches SEMI JOIN audit_match_store USING (match_id)
        QUALIFY count(DISTINCT hero) OVER (PARTITION BY match_id, ingest_seq) = 10
    )
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY match_id)
)
SELECT match_id, radiant_win, hero, radiant_team, 'replaced' AS state, ingest_seq FROM replacements
UNION ALL
SELECT *, CASE WHEN match_id IN (SELECT match_id FROM audit_match_store) THEN 'broken' ELSE 'whole' END, NULL
FROM match_heroes ANTI JOIN replacements USING (match_id)
