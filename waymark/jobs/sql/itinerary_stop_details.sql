SELECT parcours_id, site_id, ordre_visite,
       row_number() OVER (PARTITION BY parcours_id ORDER BY ordre_visite NULLS FIRST, site_id)::INTEGER AS stop_rank,
       i.deleted_at IS NULL AND s.deleted_at IS NULL AS is_active, nom_site, est_activite, est_lieu, description,
       latitude, longitude, nom_commune, nom_commune_breton, nom_department, nom_department_breton
FROM itinerary_stops JOIN itineraries i USING (parcours_id) JOIN sites s USING (site_id)
JOIN $list_communes USING (commune_id)
