-- The sorted completions of every distinct prefix.
-- uses: hero_catalog, distinct_heroes
WITH options AS (
    SELECT 'counter' AS prompt, hero FROM hero_catalog WHERE page_id = (SELECT max(page_id) FROM hero_catalog)
    UNION ALL
    SELECT 'pick', hero FROM distinct_heroes
)
SELECT prompt, prefix, row_number() OVER (PARTITION BY prompt, prefix ORDER BY hero) - 1 AS idx, hero
FROM (SELECT DISTINCT prompt, prefix FROM prefixes) JOIN options USING (prompt)
WHERE starts_with(hero, prefix)
