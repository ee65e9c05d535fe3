-- The unpicked hero that best counters each whole match's winners.
-- uses: whole_rows, exact_matchups
WITH best AS (
    SELECT match_id, name AS best_counter, sum(adv)::DOUBLE AS s_adv
    FROM (SELECT DISTINCT match_id, slug AS other FROM whole_rows WHERE won)
    JOIN exact_matchups USING (other)
    ANTI JOIN (SELECT match_id, slug AS name FROM whole_rows) USING (match_id, name)
    GROUP BY match_id, name
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY sum(adv) DESC, name) = 1
)
SELECT * FROM (SELECT DISTINCT match_id FROM whole_rows) LEFT JOIN best USING (match_id)
