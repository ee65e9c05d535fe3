-- The rows of whole matches, with whether the hero won and its slug.
-- uses: audit_match_store
SELECT *, radiant_win = radiant_team AS won, replace(replace(lower(hero), '''', ''), ' ', '-') AS slug
FROM match_heroes ANTI JOIN audit_match_store USING (match_id)
