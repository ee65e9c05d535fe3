-- Each crawl measured against its own index page.
-- uses: extract_matchups, hero_catalog
WITH fetches AS (
    SELECT page_id, name, fetch_seq, count(adv) AS good, count(row_pos) - count(adv) AS bad
    FROM (SELECT DISTINCT page_id, name, fetch_seq FROM matchup_pages)
    LEFT JOIN extract_matchups USING (name, fetch_seq)
    GROUP BY ALL
), listings AS (
    SELECT DISTINCT page_id, hero AS name, true AS is_listed FROM hero_catalog
)
SELECT page_id,
    coalesce(any_value(heroes), 0) AS listed,
    count(*) AS pages,
    count(*) - count(is_listed) AS unlisted_pages,
    count(*) FILTER (good = 0) AS empty_pages,
    sum(bad)::BIGINT AS bad_rows,
    listed - count(DISTINCT name) FILTER (is_listed AND good > 0) AS missing
FROM fetches
LEFT JOIN listings USING (page_id, name)
LEFT JOIN (SELECT page_id, count(*) AS heroes FROM listings GROUP BY page_id) USING (page_id)
GROUP BY page_id
