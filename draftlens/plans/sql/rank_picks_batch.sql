-- The pick ranking of every draft.
WITH picked AS (
    SELECT draft_id, unnest(enemies) AS hero, true AS radiant_win FROM pick_drafts
    UNION
    SELECT draft_id, unnest(allies), false FROM pick_drafts
), qualifying AS (
    SELECT DISTINCT draft_id, match_id FROM picked JOIN match_heroes USING (hero, radiant_win)
)
SELECT draft_id, hero, count(*) AS wins,
    row_number() OVER (PARTITION BY draft_id ORDER BY count(*), hero) AS pos
FROM qualifying JOIN match_heroes USING (match_id) ANTI JOIN picked USING (draft_id, hero)
WHERE radiant_win = radiant_team
GROUP BY draft_id, hero
