SELECT site_id, nom_site, est_activite, est_lieu, description, latitude, longitude, commune_id, c.nom_commune,
       c.nom_department, c.nom_department_breton, prestataire_id, created_at, updated_at
FROM sites JOIN $list_communes c USING (commune_id)
WHERE deleted_at IS NULL
