-- The stored matches with all deliveries merged in.
-- uses: append_matches
SELECT * FROM match_heroes UNION ALL SELECT * FROM append_matches
