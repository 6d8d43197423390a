SELECT code_insee, nom_commune, code_department, nom_department,
       row_number() OVER (ORDER BY department_id, nom_commune, commune_id) - 1 AS sort_pos
FROM $stage_gazetteer
