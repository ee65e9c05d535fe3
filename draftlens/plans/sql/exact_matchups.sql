-- The stored advantages to six decimals, for exact sums.
SELECT name, other, adv::DECIMAL(18, 6) AS adv FROM matchups
