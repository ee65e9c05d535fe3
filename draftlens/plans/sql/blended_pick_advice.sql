-- Five picks per draft by advantage over its enemies plus synergy with its allies.
-- uses: ally_pair_win_rates, exact_matchups
WITH slugs AS (
    SELECT hero, replace(replace(lower(hero), '''', ''), ' ', '-') AS slug
    FROM (SELECT hero FROM match_heroes UNION SELECT unnest(enemies) FROM pick_drafts)
), enemy AS (
    SELECT DISTINCT draft_id, unnest(enemies) AS hero FROM pick_drafts
), ally AS (
    SELECT DISTINCT draft_id, unnest(allies) AS hero FROM pick_drafts
), terms AS (
    SELECT draft_id, hero, adv, 0 AS synergy
    FROM (SELECT DISTINCT draft_id, slug AS other FROM enemy JOIN slugs USING (hero))
    JOIN exact_matchups USING (other)
    JOIN slugs ON slug = name
    WHERE hero IN (SELECT hero FROM match_heroes)
    UNION ALL
    SELECT draft_id, pair.hero, 0,
        sign(2 * wins - games) * ((abs(2 * wins - games) * 100000000 + games) // (2 * games)) * 0.000001
    FROM ally JOIN ally_pair_win_rates AS pair ON pair.ally = ally.hero
    WHERE games >= 20
)
SELECT draft_id, row_number() OVER (PARTITION BY draft_id ORDER BY sum(adv + synergy) DESC, hero) AS pos, hero,
    sum(adv)::DOUBLE AS s_adv, sum(synergy)::DOUBLE AS synergy, sum(adv + synergy)::DOUBLE AS score
FROM terms ANTI JOIN (FROM enemy UNION FROM ally) USING (draft_id, hero)
GROUP BY draft_id, hero
QUALIFY pos <= 5
