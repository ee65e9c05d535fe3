-- Every line's enemies and best counter.
-- uses: enemy_rounds, counter_sessions
SELECT session_id, seq, round, enemies, name AS best_counter, s_adv
FROM enemy_rounds LEFT JOIN (FROM counter_sessions WHERE pos = 1) USING (session_id, seq)
