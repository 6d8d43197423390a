SELECT * REPLACE (
    coalesce(nom_site, '') AS nom_site, coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
    coalesce(nullif(array_to_string(
        [regexp_replace(string_split(uri, '#')[-1], $padding) FOR uri IN string_split(type_site, '|')], '; '
    ), ''), 'Autre') AS type_site)
FROM $stage_poi_documents
