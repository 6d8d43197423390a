WITH old_versions AS (
    SELECT * FROM activity_feed WHERE nom_site <> '' AND code_insee <> ''
    QUALIFY row_number() OVER (PARTITION BY nom_site, code_insee ORDER BY row_pos DESC) = 1
), new_versions AS (
    SELECT * FROM $extract_activities WHERE nom_site <> '' AND code_insee <> ''
    QUALIFY row_number() OVER (PARTITION BY nom_site, code_insee ORDER BY line_id DESC) = 1
), compared AS (
    SELECT nom_site, code_insee, row_pos, line_id, list_filter([
               if(if(isnan(o.latitude), NULL, o.latitude) IS DISTINCT FROM n.latitude, 'latitude', NULL),
               if(if(isnan(o.longitude), NULL, o.longitude) IS DISTINCT FROM n.longitude, 'longitude', NULL),
               if(nullif(o.nom_commune, '') IS DISTINCT FROM n.nom_commune, 'nom_commune', NULL),
               if(nullif(o.description, '') IS DISTINCT FROM n.description, 'description', NULL)
           ], lambda name: name IS NOT NULL AND row_pos IS NOT NULL AND line_id IS NOT NULL) AS changed_columns
    FROM old_versions o FULL JOIN new_versions n USING (nom_site, code_insee)
)
SELECT nom_site, code_insee, row_pos, line_id,
       CASE WHEN row_pos IS NULL THEN 'new' WHEN line_id IS NULL THEN 'absent'
            WHEN len(changed_columns) > 0 THEN 'changed' ELSE 'same' END AS status,
       changed_columns
FROM compared
