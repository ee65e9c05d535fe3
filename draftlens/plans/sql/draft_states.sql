-- Both lists as text.
-- uses: pick_lists
SELECT session_id, seq, len(enemies) AS n_enemies, len(allies) AS n_allies,
    coalesce(array_to_string(enemies, '|'), '') AS enemies, coalesce(array_to_string(allies, '|'), '') AS allies
FROM pick_lists
