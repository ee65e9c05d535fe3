-- The distinct stored names, lower-cased afterwards.
SELECT lower(hero) AS hero FROM (SELECT DISTINCT hero FROM match_heroes)
