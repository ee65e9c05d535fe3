-- Each pair's last readable value on a catalogued page, or else its stored one.
-- uses: extract_matchups, hero_catalog
SELECT name, adv, other, fetch_seq
FROM (
    SELECT name, adv, other, fetch_seq, row_pos FROM extract_matchups
    WHERE adv IS NOT NULL AND name IN (SELECT hero FROM hero_catalog)
    UNION ALL
    SELECT name, adv, other, NULL, NULL FROM matchups
)
QUALIFY row_number() OVER (PARTITION BY name, other ORDER BY fetch_seq DESC NULLS LAST, row_pos DESC) = 1
