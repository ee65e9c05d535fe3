-- The five best picks of every draft once all deliveries are merged in.
-- uses: stream_matches
WITH picked AS (
    SELECT draft_id, unnest(enemies) AS hero, true AS radiant_win FROM pick_drafts
    UNION
    SELECT draft_id, unnest(allies), false FROM pick_drafts
), qualifying AS (
    SELECT DISTINCT draft_id, match_id FROM picked JOIN stream_matches USING (hero, radiant_win)
)
SELECT draft_id, row_number() OVER (PARTITION BY draft_id ORDER BY count(*) DESC, hero) AS pos,
    hero, count(*) AS wins
FROM qualifying JOIN stream_matches USING (match_id) ANTI JOIN picked USING (draft_id, hero)
WHERE radiant_win = radiant_team
GROUP BY draft_id, hero
QUALIFY pos <= 5
