SELECT 'roles' AS table_name, 3::BIGINT AS n_rows, 3::BIGINT AS max_id
UNION ALL SELECT 'departments', count(*), max(department_id) FROM departments
UNION ALL SELECT 'communes', count(*), max(commune_id) FROM communes
UNION ALL SELECT 'sites', count(*), max(site_id) FROM sites
UNION ALL SELECT 'accounts', count(*), max(user_id) FROM accounts
UNION ALL SELECT 'itineraries', count(*), max(parcours_id) FROM itineraries
UNION ALL SELECT 'itinerary_stops', count(*), max(parcours_site_id) FROM itinerary_stops
