-- SQL has no table of named entities, so this knows only a few. All numbered ones are decoded.
WITH pages AS (
    SELECT fetch_id, regexp_replace(body, '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>', '', 'g') AS html
    FROM web_fetches WHERE feed = 'translations' AND http_status = 200
), pieces AS (
    SELECT fetch_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_pos
    FROM (SELECT fetch_id, regexp_split_to_array(html, '(?i)<li(\s[^>]*)?>')[2:] AS parts FROM pages)
), untagged AS (
    SELECT fetch_id, piece_pos,
           regexp_replace(regexp_split_to_array(piece, '(?i)</(li|ul|ol)\s*>')[1], '<[^>]*>', '', 'g') AS item
    FROM pieces
), decoded AS (
    SELECT fetch_id, piece_pos, regexp_replace(list_reduce(
               regexp_extract_all(item, '&#?\w+;'),
               lambda so_far, entity: replace(so_far, entity, coalesce(
                   chr(try_cast(replace(replace(entity[2:-2], '#x', '0x'), '#', '') AS INTEGER)),
                   MAP {'&eacute;': 'é', '&egrave;': 'è', '&nbsp;': ' ', '&amp;': '&'}[entity], entity)),
               item), '[\s\x0B\x85\p{Z}]+', ' ', 'g') AS item
    FROM untagged
)
SELECT fetch_id, (row_number() OVER (PARTITION BY fetch_id ORDER BY piece_pos) - 1)::INTEGER AS pair_pos,
       trim(left(item, strpos(item, ':') - 1)) AS nom, trim(substr(item, strpos(item, ':') + 1)) AS nom_breton
FROM decoded WHERE contains(item, ':')
