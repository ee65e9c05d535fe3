-- Every distinct delivery with its typed payload fields, and its status if it were old enough.
WITH documents AS (
    SELECT DISTINCT match_id, ingest_seq, error, floor(epoch(fetched_at))::BIGINT AS fetched,
        CASE WHEN json_valid(payload) THEN payload END AS doc
    FROM raw_matches
), fields AS (
    SELECT * EXCLUDE (doc),
        CASE WHEN json_type(doc, '$.start_time') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.start_time' AS BIGINT) END AS start_time,
        CASE WHEN json_type(doc, '$.radiant_win') = 'BOOLEAN'
            THEN (doc ->> '$.radiant_win') = 'true' END AS radiant_win,
        CASE WHEN json_type(doc, '$.players') = 'ARRAY' THEN list_transform(
            json_extract(doc, '$.players[*]'),
            lambda player: CASE WHEN json_type(player, '$.hero_name') = 'VARCHAR'
                THEN lower(player ->> '$.hero_name') END
        ) END AS heroes
    FROM documents
)
SELECT *,
    CASE WHEN error IS NULL THEN start_time + 60000 END AS due_at,
    CASE
        WHEN error IS NOT NULL THEN 'fetch_error'
        WHEN start_time IS NULL THEN 'missing_start_time'
        WHEN heroes IS NULL THEN 'missing_players'
        WHEN list_count(heroes) < len(heroes) THEN 'missing_hero_name'
        WHEN len(heroes) <> 10 THEN 'incomplete_match'
        WHEN radiant_win IS NULL THEN 'missing_radiant_win'
        ELSE 'ok'
    END AS status_when_due
FROM fields
