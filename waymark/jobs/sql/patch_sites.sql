WITH applied AS (
    SELECT site_id, count(*) AS n,
           arg_max(COLUMNS('^(nom|description|commune_id|est_activite|est_lieu|latitude|longitude)$$'), request_id)
    FROM $requests
    WHERE kind = 'update_site' AND (commune_id IS NULL OR commune_id IN (SELECT commune_id FROM communes))
      AND NOT (nom IS NULL AND description IS NULL AND commune_id IS NULL AND est_activite IS NULL
               AND est_lieu IS NULL AND latitude IS NULL AND longitude IS NULL)
    GROUP BY site_id
)
SELECT site_id, coalesce(a.nom, nom_site) AS nom_site, coalesce(a.description, s.description) AS description,
       coalesce(a.commune_id, s.commune_id) AS commune_id, coalesce(a.est_activite, s.est_activite) AS est_activite,
       coalesce(a.est_lieu, s.est_lieu) AS est_lieu, coalesce(a.latitude, s.latitude) AS latitude,
       coalesce(a.longitude, s.longitude) AS longitude, if(n > 0, $run_time, updated_at) AS updated_at,
       coalesce(n, 0) AS n_applied
FROM sites s LEFT JOIN applied a USING (site_id)
