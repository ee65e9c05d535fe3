-- The payload fields of every delivery.
-- uses: parsed_deliveries
SELECT match_id, ingest_seq, error, start_time, radiant_win, len(heroes) AS n_players,
    CASE WHEN len(heroes) = 0 THEN ''
        ELSE array_to_string(list_transform(heroes, lambda hero: coalesce(hero, '?')), '|') END AS heroes
FROM parsed_deliveries
