-- The counter ranking after every line, by the catalogued pages fetched until it was typed.
-- uses: enemy_lists, extract_matchups, hero_catalog
WITH versions AS (
    SELECT name, other, adv, fetch_seq, row_pos, fetched_at
    FROM extract_matchups JOIN (SELECT DISTINCT name, fetch_seq, fetched_at FROM matchup_pages) USING (name, fetch_seq)
    WHERE adv IS NOT NULL AND name IN (SELECT hero FROM hero_catalog)
    UNION ALL
    SELECT name, other, adv, NULL, NULL, NULL FROM matchups
), known AS (
    SELECT session_id, seq, name, adv::DECIMAL(18, 6) AS adv
    FROM (SELECT session_id, seq, enemies, unnest(list_distinct(enemies)) AS other FROM enemy_lists)
    JOIN (SELECT DISTINCT session_id, seq, typed_at FROM counter_events) USING (session_id, seq)
    JOIN versions USING (other)
    WHERE (fetched_at IS NULL OR fetched_at <= typed_at) AND NOT list_contains(enemies, name)
    QUALIFY row_number() OVER (
        PARTITION BY session_id, seq, name, other ORDER BY fetch_seq DESC NULLS LAST, row_pos DESC
    ) = 1
)
SELECT session_id, seq, name, sum(adv)::DOUBLE AS s_adv,
    row_number() OVER (PARTITION BY session_id, seq ORDER BY sum(adv) DESC, name) AS pos
FROM known
GROUP BY session_id, seq, name
