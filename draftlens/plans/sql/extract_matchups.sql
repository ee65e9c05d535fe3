-- The opponent and third cell of every marked row of every distinct matchup page.
WITH pages AS (
    SELECT DISTINCT name, fetch_seq,
        regexp_replace(html, '(?is)<!--.*?(-->|$)|<script\b.*?(</script>|$)', '', 'g') AS html
    FROM matchup_pages
), all_rows AS (
    SELECT name, fetch_seq, unnest(trs) AS tr, generate_subscripts(trs, 1) AS nth
    FROM (SELECT *, regexp_extract_all(html, '(?is)<tr\b.*?(</tr>|$)') AS trs FROM pages)
), marked AS (
    SELECT name, fetch_seq,
        row_number() OVER (PARTITION BY name, fetch_seq ORDER BY nth) - 1 AS row_pos,
        trim(regexp_extract(tr, '(?i)\sdata-link-to\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"''') AS link,
        regexp_replace(
            regexp_extract_all(tr, '(?is)<td\b.*?</td>')[3], '<(?:[^>"'']|"[^"]*"|''[^'']*'')*>', '', 'g'
        ) AS cell
    FROM all_rows
    WHERE regexp_matches(regexp_extract(tr, '^<(?:[^>"'']|"[^"]*"|''[^'']*'')*>'), '(?i)\sdata-link-to[\s=>]')
), decoded AS (
    SELECT *, list_transform([link, cell], lambda encoded:
        array_to_string(list_transform(regexp_extract_all(encoded, '&#?\w+;|&|[^&]+'), lambda piece: CASE
            WHEN regexp_full_match(piece, '&#[0-9]+;') THEN chr(piece[3:-2]::INTEGER)
            WHEN regexp_full_match(piece, '&#[xX][0-9a-fA-F]+;') THEN chr(('0x' || piece[4:-2])::INTEGER)
            ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&nbsp;': chr(160)}[piece], piece)
        END), '')) AS texts
    FROM marked
)
SELECT name, fetch_seq, row_pos,
    replace(coalesce(texts[1], ''), '/heroes/', '') AS other,
    nullif(
        regexp_extract(trim(texts[2][:-2], E' \t\r\n'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'), ''
    )::DOUBLE AS adv
FROM decoded
