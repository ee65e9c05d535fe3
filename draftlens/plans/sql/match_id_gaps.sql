-- The ranges between consecutive stored ids, with their requested ids.
WITH gaps AS (
    SELECT lag(match_id) OVER (ORDER BY match_id) + 1 AS gap_start, match_id - 1 AS gap_end
    FROM (SELECT DISTINCT match_id FROM match_heroes)
    QUALIFY gap_start <= gap_end
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS n_missing, count(DISTINCT match_id) AS n_requested
FROM gaps LEFT JOIN raw_matches ON match_id BETWEEN gap_start AND gap_end
GROUP BY gap_start, gap_end
