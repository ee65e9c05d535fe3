-- Each team completed by trying every name at every step.
-- uses: exact_matchups
WITH RECURSIVE steps AS (
    SELECT draft_id, list_distinct(enemies) AS enemies, coalesce(list_distinct(allies), []) AS team,
        0::BIGINT AS step, NULL::VARCHAR AS name, 0::DECIMAL(38, 6) AS cover
    FROM counter_drafts
    WHERE list_count(enemies) > 0
    UNION ALL
    SELECT draft_id, enemies, list_append(team, added), step + 1, added, sum(best)
    FROM (
        SELECT draft_id, enemies, team, step, added, greatest(held, coalesce(adv, 0)) AS best
        FROM (
            SELECT draft_id, enemies, team, step, enemy,
                greatest(coalesce(max(adv) FILTER (list_contains(team, edge.name)), 0), 0) AS held
            FROM (SELECT *, unnest(enemies) AS enemy FROM steps WHERE len(team) < 5)
            LEFT JOIN exact_matchups AS edge ON other = enemy
            GROUP BY draft_id, enemies, team, step, enemy
        )
        JOIN (SELECT DISTINCT name AS added FROM exact_matchups) ON NOT list_contains(enemies || team, added)
        LEFT JOIN exact_matchups ON name = added AND other = enemy
    )
    GROUP BY draft_id, enemies, team, step, added
    QUALIFY row_number() OVER (PARTITION BY draft_id ORDER BY sum(best) DESC, added) = 1
)
SELECT draft_id, step, name, cover::DOUBLE AS cover FROM steps WHERE step > 0
