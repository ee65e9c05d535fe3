-- Every free hero tried against every reply.
-- uses: exact_matchups
WITH drafts AS (
    SELECT draft_id, coalesce(list_distinct(enemies), []) AS enemies, coalesce(list_distinct(allies), []) AS allies
    FROM counter_drafts
), free AS (
    SELECT draft_id, len(enemies) < 5 AS may_reply, name,
        coalesce(sum(adv) FILTER (list_contains(enemies, other)), 0) AS gain,
        coalesce(sum(adv) FILTER (list_contains(allies, other)), 0) AS pressure
    FROM drafts JOIN exact_matchups ON NOT list_contains(enemies || allies, name)
    WHERE len(allies) < 5
    GROUP BY draft_id, may_reply, name
), answered AS (
    SELECT pick.draft_id, pick.name AS pick, pick.gain, reply.name AS reply,
        coalesce(reply.pressure, 0) + coalesce(duel.adv, 0) AS threat
    FROM free AS pick
    LEFT JOIN free AS reply ON reply.draft_id = pick.draft_id AND reply.name <> pick.name AND reply.may_reply
    LEFT JOIN exact_matchups AS duel ON duel.name = reply.name AND duel.other = pick.name
    QUALIFY row_number() OVER (PARTITION BY pick.draft_id, pick.name ORDER BY threat DESC, reply.name) = 1
)
SELECT draft_id, pick, gain::DOUBLE AS gain, reply, threat::DOUBLE AS threat
FROM answered
QUALIFY row_number() OVER (PARTITION BY draft_id ORDER BY answered.gain - answered.threat DESC, pick) = 1
