WITH good_communes AS (FROM communes SEMI JOIN departments USING (department_id)),
good_accounts AS (FROM accounts SEMI JOIN $roles USING (role_id)),
good_sites AS (FROM sites SEMI JOIN good_communes USING (commune_id)),
good_itineraries AS (FROM itineraries SEMI JOIN good_accounts ON user_id = createur_id)
SELECT 'communes' AS table_name, commune_id AS row_id, 'removed' AS action
FROM communes ANTI JOIN good_communes USING (commune_id)
UNION ALL SELECT 'accounts', user_id, 'removed' FROM accounts ANTI JOIN good_accounts USING (user_id)
UNION ALL SELECT 'sites', site_id, 'removed' FROM sites ANTI JOIN good_sites USING (site_id)
UNION ALL SELECT 'sites', site_id, 'cleared' FROM good_sites ANTI JOIN good_accounts ON user_id = prestataire_id
          WHERE prestataire_id IS NOT NULL
UNION ALL SELECT 'itineraries', parcours_id, 'removed' FROM itineraries ANTI JOIN good_itineraries USING (parcours_id)
UNION ALL SELECT 'itinerary_stops', parcours_site_id, 'removed' FROM itinerary_stops
          WHERE parcours_id NOT IN (SELECT parcours_id FROM good_itineraries)
             OR site_id NOT IN (SELECT site_id FROM good_sites)
