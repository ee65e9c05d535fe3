-- The rows that the walk down appends.
-- uses: load_match_files, freshness_cutoff
SELECT * FROM load_match_files
WHERE match_id IN (SELECT match_id FROM freshness_cutoff WHERE direction = 'older')
