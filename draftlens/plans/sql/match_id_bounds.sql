-- The stored range of ids.
SELECT min(match_id) AS oldest, max(match_id) AS newest FROM match_heroes
