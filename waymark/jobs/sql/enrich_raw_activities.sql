WITH placed AS (
    SELECT row_pos, coalesce(a.nom_commune, g.nom_commune) AS nom_commune, nom_department
    FROM activity_feed a LEFT JOIN (FROM $stage_gazetteer WHERE code_insee <> '') g USING (code_insee)
)
SELECT placed.*, coalesce(nom_breton, '') AS nom_commune_breton, '' AS nom_department_breton
FROM placed LEFT JOIN (SELECT DISTINCT nom, nom_breton FROM $extract_translations WHERE nom <> '') ON nom = nom_commune
