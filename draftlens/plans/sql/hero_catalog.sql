-- The hero links of each index page, after its ten menu links.
WITH pages AS (
    SELECT page_id, regexp_replace(html, '(?is)<!--.*?(-->|$)|<script\b.*?(</script>|$)', '', 'g') AS html
    FROM index_pages
), anchors AS (
    SELECT page_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS nth
    FROM (SELECT page_id, regexp_extract_all(html, '(?i)<a\s(?:[^>"'']|"[^"]*"|''[^'']*'')*>') AS tags FROM pages)
), encoded AS (
    SELECT *, trim(regexp_extract(tag, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"''') AS href
    FROM anchors
), links AS (
    SELECT page_id, nth,
        array_to_string(list_transform(regexp_extract_all(href, '&#?\w+;|&|[^&]+'), lambda piece: CASE
            WHEN regexp_full_match(piece, '&#[0-9]+;') THEN chr(piece[3:-2]::INTEGER)
            WHEN regexp_full_match(piece, '&#[xX][0-9a-fA-F]+;') THEN chr(('0x' || piece[4:-2])::INTEGER)
            ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&nbsp;': chr(160)}[piece], piece)
        END), '') AS link
    FROM encoded
)
SELECT page_id,
    row_number() OVER (PARTITION BY page_id ORDER BY nth) - 1 AS pos,
    replace(link, '/heroes/', '') AS hero
FROM links
WHERE contains(link, '/heroes/')
QUALIFY pos >= 10
