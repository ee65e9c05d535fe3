-- The counter ranking after every line.
-- uses: enemy_lists, exact_matchups
SELECT session_id, seq, name, sum(adv)::DOUBLE AS s_adv,
    row_number() OVER (PARTITION BY session_id, seq ORDER BY sum(adv) DESC, name) AS pos
FROM (SELECT *, unnest(list_distinct(enemies)) AS other FROM enemy_lists)
JOIN exact_matchups USING (other)
WHERE NOT list_contains(enemies, name)
GROUP BY session_id, seq, name
