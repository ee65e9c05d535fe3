-- The site's advantages beside the observed ones, by slug.
-- uses: matchups_from_matches
WITH slugs AS (
    SELECT DISTINCT hero, slug FROM whole_rows
), observed AS (
    SELECT a.slug AS name, b.slug AS other, adv, games
    FROM matchups_from_matches AS pair
    JOIN slugs AS a ON a.hero = pair.name
    JOIN slugs AS b ON b.hero = pair.other
    QUALIFY row_number() OVER (PARTITION BY a.slug, b.slug ORDER BY games DESC, a.hero, b.hero) = 1
)
SELECT name, other,
    CASE WHEN games IS NULL THEN 'site' WHEN matchups.adv IS NULL THEN 'matches' ELSE 'both' END AS found_in,
    matchups.adv AS scraped_adv, observed.adv AS observed_adv, coalesce(games, 0) AS games
FROM matchups FULL JOIN observed USING (name, other)
