-- Both lists at every line that triggers a ranking.
-- uses: classify_picks
SELECT session_id, seq,
    coalesce(list(hero) FILTER (role = 'enemy') OVER so_far, []) AS enemies,
    coalesce(list(hero) FILTER (role = 'ally') OVER so_far, []) AS allies
FROM classify_picks
WHERE role <> 'skip'
WINDOW so_far AS (PARTITION BY session_id ORDER BY seq)
QUALIFY len(enemies) + len(allies) > 0
