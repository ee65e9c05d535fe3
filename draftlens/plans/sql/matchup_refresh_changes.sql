-- What a refresh does to each pair.
-- uses: refreshed_pairs
SELECT name, other,
    CASE
        WHEN stored.adv IS NULL THEN 'inserted'
        WHEN fetch_seq IS NULL THEN 'stale'
        WHEN stored.adv = fresh.adv THEN 'confirmed'
        ELSE 'updated'
    END AS change,
    stored.adv AS old_adv, fresh.adv AS new_adv, fetch_seq
FROM refreshed_pairs AS fresh LEFT JOIN matchups AS stored USING (name, other)
