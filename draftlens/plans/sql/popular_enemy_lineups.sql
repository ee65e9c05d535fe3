-- The hundred complete enemy line-ups that most sessions asked about.
-- uses: enemy_lists, counter_sessions
SELECT row_number() OVER (ORDER BY sessions DESC, rounds DESC, lineup) AS pos, *
FROM (
    SELECT array_to_string(list_sort(list_distinct(enemies)), '|') AS lineup,
        count(DISTINCT session_id) AS sessions, count(*) AS rounds, name AS best_counter, s_adv
    FROM enemy_lists LEFT JOIN (FROM counter_sessions WHERE pos = 1) USING (session_id, seq)
    WHERE len(enemies) = 5
    GROUP BY ALL
)
QUALIFY pos <= 100
