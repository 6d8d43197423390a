SELECT site_id,
       if(regexp_matches(nom_site, $ascii_person),
          CASE WHEN est_lieu THEN 'Lieu #' WHEN est_activite THEN 'Activité #' ELSE 'Site #' END || site_id,
          nom_site) AS nom_site,
       est_activite, est_lieu, commune_id, nom_commune, nom_department, nom_department_breton, description,
       NULL::TIMESTAMPTZ AS created_at, if(est_lieu, nom_commune, NULL) AS localisation_approximative,
       NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude
FROM $provider_sites
