-- The first delivered row of every match and hero.
-- uses: flatten_matches
SELECT match_id, radiant_win, hero, radiant_team
FROM flatten_matches
QUALIFY row_number() OVER (PARTITION BY match_id, hero ORDER BY ingest_seq, slot) = 1
