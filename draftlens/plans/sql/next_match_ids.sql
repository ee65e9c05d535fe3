-- The next 100,000 ids in each direction.
-- uses: match_id_bounds
SELECT * FROM (
    SELECT 'newer' AS direction, range AS step, (SELECT newest FROM match_id_bounds) + range AS match_id
    FROM range(1, 100001)
    UNION ALL
    SELECT 'older', range, (SELECT oldest FROM match_id_bounds) - range FROM range(1, 100001)
)
WHERE match_id >= 0
