-- A table built only from each catalogued hero's newest page that has any html.
-- uses: extract_matchups, hero_catalog
SELECT name, arg_max(adv, row_pos) AS adv, other
FROM extract_matchups
JOIN (
    SELECT name, max(fetch_seq) AS fetch_seq FROM matchup_pages WHERE html IS NOT NULL GROUP BY name
) USING (name, fetch_seq)
WHERE adv IS NOT NULL AND name IN (SELECT hero FROM hero_catalog)
GROUP BY name, other
