-- The pick ranking of the example draft.
-- uses: qualifying_matches
SELECT hero, count(*) AS wins, row_number() OVER (ORDER BY count(*), hero) AS pos
FROM match_heroes JOIN qualifying_matches USING (match_id)
WHERE radiant_win = radiant_team AND hero NOT IN ('ashen abbot', 'zürrow', 'calvaak', 'vo''ruun')
GROUP BY hero
