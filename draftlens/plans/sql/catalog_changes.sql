-- Differences between consecutive index pages that list any hero.
-- uses: hero_catalog
WITH pages AS (
    SELECT page_id, lag(page_id) OVER (ORDER BY page_id) AS prev_page_id
    FROM (SELECT DISTINCT page_id FROM hero_catalog)
), listed AS (
    SELECT page_id, hero, prev_page_id FROM pages JOIN hero_catalog USING (page_id)
), listed_before AS (
    SELECT pages.page_id, hero, prev_page_id FROM pages JOIN hero_catalog ON hero_catalog.page_id = prev_page_id
)
SELECT page_id, hero, 'added' AS change, prev_page_id FROM (FROM listed EXCEPT FROM listed_before)
UNION ALL
SELECT page_id, hero, 'removed', prev_page_id FROM (FROM listed_before EXCEPT FROM listed)
