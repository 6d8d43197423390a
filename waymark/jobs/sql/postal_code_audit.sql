WITH pairs AS (
    SELECT string_split(code_postal_et_commune, '#')[1] AS postal_code,
           if(contains(code_postal_et_commune, '#'),
              regexp_replace(substr(code_postal_et_commune, strpos(code_postal_et_commune, '#') + 1), $padding),
              'Inconnu') AS nom_commune,
           count(*) AS n_rows
    FROM poi_feed WHERE code_postal_et_commune IS NOT NULL GROUP BY ALL
)
SELECT p.*, g.nom_commune AS official_name,
       CASE WHEN g.nom_commune IS NULL THEN 'no_match' WHEN g.nom_commune = p.nom_commune THEN 'same_commune'
            ELSE 'other_commune' END AS verdict
FROM pairs p LEFT JOIN (FROM $stage_gazetteer WHERE code_insee <> '') g ON g.code_insee = p.postal_code
