-- Both stored directions of every pair of different heroes.
WITH heroes AS (SELECT name AS hero FROM matchups UNION SELECT other FROM matchups)
SELECT a.hero AS hero_a, b.hero AS hero_b, ab.adv AS adv_ab, ba.adv AS adv_ba,
    CASE
        WHEN ab.adv IS NOT NULL AND ba.adv IS NOT NULL THEN 'both'
        WHEN ab.adv IS NULL AND ba.adv IS NULL THEN 'none'
        ELSE 'one_way'
    END AS coverage,
    abs(ab.adv::DECIMAL(18, 6) + ba.adv::DECIMAL(18, 6))::DOUBLE AS imbalance
FROM heroes AS a
JOIN heroes AS b ON a.hero < b.hero
LEFT JOIN matchups AS ab ON ab.name = a.hero AND ab.other = b.hero
LEFT JOIN matchups AS ba ON ba.name = b.hero AND ba.other = a.hero
