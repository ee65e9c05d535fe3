-- The five best counters per draft, by the pages fetched until it was sent.
-- uses: extract_matchups
WITH versions AS (
    SELECT name, other, adv, fetch_seq, row_pos, fetched_at
    FROM extract_matchups JOIN (SELECT DISTINCT name, fetch_seq, fetched_at FROM matchup_pages) USING (name, fetch_seq)
    WHERE adv IS NOT NULL
    UNION ALL
    SELECT name, other, adv, NULL, NULL, NULL FROM matchups
), known AS (
    SELECT draft_id, name, adv::DECIMAL(18, 6) AS adv
    FROM (SELECT *, unnest(list_distinct(enemies)) AS other FROM counter_drafts) JOIN versions USING (other)
    WHERE (fetched_at IS NULL OR fetched_at <= requested_at) AND NOT list_contains(enemies, name)
    QUALIFY row_number() OVER (
        PARTITION BY draft_id, name, other ORDER BY fetch_seq DESC NULLS LAST, row_pos DESC
    ) = 1
)
SELECT draft_id, row_number() OVER (PARTITION BY draft_id ORDER BY sum(adv) DESC, name) AS pos,
    name, sum(adv)::DOUBLE AS s_adv
FROM known
GROUP BY draft_id, name
QUALIFY pos <= 5
