-- Each line's enemy list as text.
-- uses: enemy_lists
SELECT session_id, seq, round, len(enemies) AS n_enemies, coalesce(array_to_string(enemies, '|'), '') AS enemies
FROM enemy_lists
