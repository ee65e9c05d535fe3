-- The rows that a walk up appends on 2024-03-25, and those that another appends a week later.
-- uses: parsed_deliveries, load_match_files, match_id_bounds
WITH first_run AS (
    SELECT * FROM load_match_files WHERE match_id IN (
        SELECT match_id FROM parsed_deliveries WHERE match_id > (SELECT newest FROM match_id_bounds)
        QUALIFY coalesce(max(due_at) OVER (ORDER BY match_id), 0) <= 1711324800
    )
), second_run AS (
    SELECT * FROM load_match_files WHERE match_id IN (
        SELECT match_id FROM parsed_deliveries
        WHERE match_id > (SELECT max(match_id) FROM (FROM match_heroes UNION ALL FROM first_run))
        QUALIFY coalesce(max(due_at) OVER (ORDER BY match_id), 0) <= 1711929600
    )
)
SELECT *, 1::BIGINT AS run FROM first_run UNION ALL SELECT *, 2 FROM second_run
