-- Radiant's win rate per band of its summed advantage.
-- uses: whole_rows, exact_matchups
SELECT floor(score / 5)::BIGINT * 5 AS band, count(*) AS matches, count(*) FILTER (radiant_win) AS radiant_wins,
    radiant_wins / matches AS win_rate, sum(missing)::BIGINT AS missing_pairs
FROM (
    SELECT match_id, a.radiant_win, coalesce(sum(adv), 0) AS score, count(*) - count(adv) AS missing
    FROM whole_rows AS a
    JOIN whole_rows AS b USING (match_id)
    LEFT JOIN exact_matchups ON name = a.slug AND other = b.slug
    WHERE a.radiant_team AND NOT b.radiant_team
    GROUP BY match_id, a.radiant_win
)
GROUP BY band
