-- The answer to each session's last line.
-- uses: pick_sessions
SELECT session_id, hero, seq, wins, pos
FROM pick_sessions
JOIN (SELECT session_id, max(seq) AS seq FROM pick_lists GROUP BY session_id) USING (session_id, seq)
