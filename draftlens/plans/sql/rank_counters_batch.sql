-- The counter ranking of every draft.
-- uses: exact_matchups
SELECT draft_id, name, sum(adv)::DOUBLE AS s_adv,
    row_number() OVER (PARTITION BY draft_id ORDER BY sum(adv) DESC, name) AS pos
FROM (SELECT *, unnest(list_distinct(enemies)) AS other FROM counter_drafts)
JOIN exact_matchups USING (other)
WHERE NOT list_contains(enemies, name)
GROUP BY draft_id, name
