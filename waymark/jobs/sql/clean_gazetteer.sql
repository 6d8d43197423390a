SELECT row_pos, regexp_replace(g.code_insee, $padding) AS code_insee,
       regexp_replace(coalesce(nom_commune, 'Inconnu'), $padding) AS nom_commune,
       regexp_replace(coalesce(nom_department, 'Inconnu'), $padding) AS nom_department
FROM gazetteer g
QUALIFY row_number() OVER (PARTITION BY g.code_insee ORDER BY row_pos) = 1
