SELECT a.row_pos, m.nom_site, m.description, latitude, longitude, code_insee, nom_commune,
       coalesce(instant, $run_time) AS created_at, coalesce(instant, $run_time) AS updated_at,
       m.anonymized, true AS est_activite
FROM $located_activities a JOIN $mask_person_names m ON m.origin = 'activity' AND m.row_pos = a.row_pos
QUALIFY row_number() OVER (
    PARTITION BY a.updated_at, a.nom_site, latitude, longitude, code_insee, nom_commune, act_sport, act_cult,
                 a.description, point_geo
    ORDER BY a.row_pos) = 1
