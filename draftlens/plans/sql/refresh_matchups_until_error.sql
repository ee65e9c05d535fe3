-- The advantage table when each crawl counts only up to its first unreadable row.
-- uses: extract_matchups, hero_catalog
WITH counting AS (
    SELECT name, adv, other, fetch_seq, row_pos
    FROM extract_matchups
    JOIN (SELECT DISTINCT name, fetch_seq, page_id FROM matchup_pages) USING (name, fetch_seq)
    JOIN (SELECT DISTINCT page_id, hero AS name FROM hero_catalog) USING (page_id, name)
    QUALIFY bool_and(adv IS NOT NULL) OVER (PARTITION BY page_id ORDER BY fetch_seq, name, row_pos)
)
SELECT name, adv, other, fetch_seq
FROM (
    SELECT name, adv, other, fetch_seq, row_pos FROM counting
    UNION ALL
    SELECT name, adv, other, NULL, NULL FROM matchups
)
QUALIFY row_number() OVER (PARTITION BY name, other ORDER BY fetch_seq DESC NULLS LAST, row_pos DESC) = 1
