-- The whole table after both walks.
-- uses: ingest_newer_matches, backfill_older_matches
SELECT *, 'stored' AS origin FROM match_heroes
UNION ALL SELECT *, 'newer' FROM ingest_newer_matches
UNION ALL SELECT *, 'older' FROM backfill_older_matches
