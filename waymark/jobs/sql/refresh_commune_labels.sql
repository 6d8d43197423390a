WITH labelled AS (
    SELECT l.code_insee, l.nom_commune, g.nom_department
    FROM $clean_labels l LEFT JOIN $stage_gazetteer g USING (code_insee)
    WHERE regexp_matches(l.code_insee, $visible)
), assessed AS (
    SELECT c.*, if(c.code_insee IS NOT NULL,
                   c.code_insee IN (SELECT code_insee FROM labelled),
                   EXISTS (SELECT 1 FROM labelled l
                           WHERE l.nom_commune = c.nom_commune AND l.nom_department = d.nom_department
                             AND l.nom_commune <> '' AND l.nom_department <> '')) AS has_label
    FROM communes c LEFT JOIN departments d USING (department_id)
)
SELECT commune_id, if(code_insee IS NULL, 'name', 'code') AS matched_on, has_label AS label_cite_caractere,
       has_label <> coalesce(assessed.label_cite_caractere, false) AS is_changed
FROM assessed
