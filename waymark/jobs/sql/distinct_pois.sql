SELECT * REPLACE (coalesce(nullif(nom_site, ''), arg_min(nom_site, row_pos) FILTER (nom_site <> '')
                           OVER (PARTITION BY type_site, latitude, longitude)) AS nom_site)
FROM (
    SELECT * FROM $poi_identities
    QUALIFY row_number() OVER (PARTITION BY nom_site, type_site, latitude, longitude ORDER BY row_pos) = 1
)
