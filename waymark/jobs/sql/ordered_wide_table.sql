WITH translations AS MATERIALIZED $clean_translations, stacked AS (
    SELECT 'poi' AS origin, * REPLACE (regexp_replace(nom_commune, $padding) AS nom_commune) FROM $clean_pois
    UNION ALL BY NAME
    SELECT 'activity' AS origin, *, false AS est_lieu FROM $clean_activities WHERE nom_commune <> ''
)
SELECT origin, row_pos, regexp_replace(coalesce(nom_site, ''), $padding) AS nom_site, description,
       latitude, longitude, updated_at, coalesce(s.code_insee, '') AS code_insee,
       regexp_replace(s.nom_commune, $padding) AS nom_commune, created_at, anonymized, est_activite, est_lieu,
       l.code_insee IS NOT NULL AS label_cite_caractere, coalesce(g.nom_department, '') AS nom_department,
       coalesce(c.nom_commune_breton, '') AS nom_commune_breton,
       coalesce(d.nom_department_breton, '') AS nom_department_breton,
       row_number() OVER (ORDER BY origin DESC, row_pos, c.fetch_id, c.pair_pos, d.fetch_id, d.pair_pos) AS place
FROM stacked s
LEFT JOIN (FROM $clean_labels WHERE regexp_matches(code_insee, $visible)) l ON l.code_insee = s.code_insee
LEFT JOIN (FROM $stage_gazetteer WHERE code_insee <> '') g ON g.code_insee = s.code_insee
LEFT JOIN (FROM translations WHERE nom_commune <> '') c ON c.nom_commune = s.nom_commune
LEFT JOIN (FROM translations WHERE nom_department <> '') d ON d.nom_department = g.nom_department
