-- Every ignored token with the nearest slug within two edits.
-- uses: hero_catalog
WITH tokens AS (
    SELECT token, count(DISTINCT (session_id, seq)) AS n_lines, count(DISTINCT session_id) AS n_sessions
    FROM counter_events
    WHERE token <> '' AND token NOT IN (SELECT hero FROM hero_catalog)
    GROUP BY token
), distances AS (
    -- DuckDB counts bytes. Against ASCII slugs, one odd byte can stand for any other character.
    SELECT token, hero,
        levenshtein(regexp_replace(trim(lower(token), ' '), '[^[:ascii:]]', chr(1), 'g'), hero) AS distance
    FROM tokens JOIN (SELECT DISTINCT hero FROM hero_catalog) ON hero <> ''
)
SELECT token, n_lines, n_sessions, hero AS suggestion, distance
FROM tokens LEFT JOIN (FROM distances WHERE distance <= 2) USING (token)
QUALIFY row_number() OVER (PARTITION BY token ORDER BY distance, hero) = 1
