-- The advantage table after a refresh.
-- uses: refreshed_pairs
SELECT name, adv, other FROM refreshed_pairs
