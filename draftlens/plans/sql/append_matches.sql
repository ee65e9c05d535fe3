-- The delivered rows whose key is not stored.
-- uses: load_match_files
SELECT * FROM load_match_files ANTI JOIN match_heroes USING (match_id, hero)
