WITH stripped AS (
    SELECT * REPLACE (regexp_replace(nom_site, $padding) AS nom_site,
                      regexp_replace(code_insee, $padding) AS code_insee)
    FROM $dated_activities
)
SELECT nom_site, code_insee, row_pos, instant AS updated_at, nom_commune, description,
       count(*) OVER (PARTITION BY nom_site, code_insee) AS n_versions
FROM stripped WHERE nom_site <> '' AND code_insee <> ''
QUALIFY row_number() OVER (PARTITION BY nom_site, code_insee ORDER BY instant DESC NULLS LAST, row_pos DESC) = 1
