WITH pairs AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY pair_pos DESC) <= 4 AS is_department
    FROM $extract_translations
)
SELECT fetch_id, pair_pos,
       if(is_department, '', nom) AS nom_commune, if(is_department, '', nom_breton) AS nom_commune_breton,
       if(is_department, nom, '') AS nom_department, if(is_department, nom_breton, '') AS nom_department_breton
FROM pairs
QUALIFY row_number() OVER (
    PARTITION BY nom_commune, nom_commune_breton, nom_department, nom_department_breton
    ORDER BY fetch_id, pair_pos) = 1
