-- Both sides of every whole match.
-- uses: whole_rows
SELECT match_id, radiant_team, won, list(hero ORDER BY hero) AS heroes FROM whole_rows GROUP BY ALL
