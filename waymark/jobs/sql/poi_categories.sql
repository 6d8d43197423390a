WITH listed AS (
    SELECT row_pos, [regexp_replace(item, $padding) FOR item IN string_split(type_site, ';')] AS items
    FROM $poi_identities
), reduced AS (
    SELECT row_pos, list_filter(items, lambda item, i: item <> '' AND list_position(items, item) = i) AS categories
    FROM listed
)
SELECT row_pos, coalesce(array_to_string(categories, '; '), '') AS type_site, categories FROM reduced
