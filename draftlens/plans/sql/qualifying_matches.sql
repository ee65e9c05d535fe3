-- The matches that qualify for the example draft.
SELECT DISTINCT match_id
FROM match_heroes
WHERE (radiant_win AND hero IN ('ashen abbot', 'zürrow')) OR (NOT radiant_win AND hero IN ('calvaak', 'vo''ruun'))
