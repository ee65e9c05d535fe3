-- Streaming the lines ends in the same enemy lists as reading them at once.
-- uses: enemy_rounds
SELECT session_id, seq, round, enemies FROM enemy_rounds
