-- Runs of consecutive equal readings of each pair.
-- uses: extract_matchups
WITH readings AS (
    SELECT name, other, fetch_seq, arg_max(adv, row_pos) AS adv
    FROM extract_matchups WHERE adv IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY name, other ORDER BY fetch_seq)
        - row_number() OVER (PARTITION BY name, other, adv ORDER BY fetch_seq) AS island
    FROM readings
), versions AS (
    SELECT name, other, adv, min(fetch_seq) AS from_seq, count(*) AS readings
    FROM islands GROUP BY name, other, adv, island
)
SELECT name, other, from_seq,
    lead(from_seq) OVER (PARTITION BY name, other ORDER BY from_seq) AS to_seq, adv, readings
FROM versions
