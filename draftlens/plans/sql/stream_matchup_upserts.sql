-- Streaming the pages ends in the same table as a refresh.
-- uses: refreshed_pairs
SELECT name, other, adv, fetch_seq FROM refreshed_pairs
