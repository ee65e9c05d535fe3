-- Every draft's heroes by their record on teams that held an ally or faced an enemy.
-- uses: whole_rows
WITH picked AS (
    SELECT draft_id, unnest(enemies) AS hero, false AS is_ally FROM pick_drafts
    UNION
    SELECT draft_id, unnest(allies), true FROM pick_drafts
), relevant AS (
    SELECT DISTINCT draft_id, match_id, radiant_team = is_ally AS radiant_team
    FROM picked JOIN whole_rows USING (hero)
), records AS (
    SELECT draft_id, hero, count(*) AS games, count(*) FILTER (won) AS wins, wins / games AS win_rate
    FROM relevant JOIN whole_rows USING (match_id, radiant_team) ANTI JOIN picked USING (draft_id, hero)
    GROUP BY draft_id, hero
)
SELECT *, row_number() OVER (PARTITION BY draft_id ORDER BY win_rate DESC, games DESC, hero) AS pos FROM records
