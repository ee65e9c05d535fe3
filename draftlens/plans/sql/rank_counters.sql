-- The counter ranking of the example enemies.
-- uses: exact_matchups
SELECT name, sum(adv)::DOUBLE AS s_adv, row_number() OVER (ORDER BY sum(adv) DESC, name) AS pos
FROM exact_matchups
WHERE other IN ('bog-piper', 'ashen-abbot', 'ruskith', 'zurrow')
    AND name NOT IN ('bog-piper', 'ashen-abbot', 'ruskith', 'zurrow')
GROUP BY name
