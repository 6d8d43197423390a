WITH masked AS (
    SELECT p.row_pos,
           if(regexp_matches(p.nom_site, $person), 'Site touristique #' || p.row_pos, p.nom_site) AS nom_site,
           m.description, latitude, longitude,
           coalesce(string_split(code_postal_et_nom_commune, '#')[1], '00000') AS code_insee,
           if(contains(code_postal_et_nom_commune, '#'),
              substr(code_postal_et_nom_commune, strpos(code_postal_et_nom_commune, '#') + 1),
              'Inconnu') AS nom_commune,
           coalesce(p.updated_at::TIMESTAMPTZ, $run_time) AS created_at,
           regexp_matches(p.nom_site, $person) OR m.anonymized AS anonymized
    FROM $distinct_pois p JOIN $mask_person_names m ON m.origin = 'poi' AND m.row_pos = p.row_pos
    WHERE p.nom_site IS NOT NULL
)
SELECT * EXCLUDE (anonymized), created_at AS updated_at, anonymized,
       regexp_matches(regexp_replace(lower(nom_site), $non_letters), $keywords) AS est_activite,
       NOT est_activite AS est_lieu
FROM masked
