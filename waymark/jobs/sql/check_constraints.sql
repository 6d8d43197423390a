WITH all_accounts(origin, row_id, username, password_hash, role_id) AS (
    SELECT 'stored', user_id, username, password_hash, role_id FROM accounts
    UNION ALL SELECT 'request', request_id, username, password_hash, 2 FROM $requests WHERE kind = 'register'
), all_sites(origin, row_id, nom_site, commune_id, prestataire_id) AS (
    SELECT 'stored', site_id, nom_site, commune_id, prestataire_id FROM sites
    UNION ALL SELECT 'request', request_id, nom, commune_id, user_id FROM $requests WHERE kind = 'create_site'
), all_itineraries(origin, row_id, nom_parcours, createur_id) AS (
    SELECT 'stored', parcours_id, nom_parcours, createur_id FROM itineraries
    UNION ALL SELECT 'request', request_id, nom, user_id FROM $requests WHERE kind = 'create_itinerary'
), cells(table_name, origin, row_id, column_name, value, is_required, is_unique, parent) AS (
    SELECT 'accounts', origin, row_id, 'username', username, true, true, NULL FROM all_accounts
    UNION ALL SELECT 'accounts', origin, row_id, 'password_hash', password_hash, true, false, NULL FROM all_accounts
    UNION ALL SELECT 'accounts', origin, row_id, 'role_id', role_id::TEXT, true, false, 'roles' FROM all_accounts
    UNION ALL SELECT 'sites', origin, row_id, 'nom_site', nom_site, true, false, NULL FROM all_sites
    UNION ALL SELECT 'sites', origin, row_id, 'commune_id', commune_id::TEXT, true, false, 'communes' FROM all_sites
    UNION ALL SELECT 'sites', origin, row_id, 'prestataire_id', prestataire_id::TEXT, false, false, 'accounts'
              FROM all_sites
    UNION ALL SELECT 'itineraries', origin, row_id, 'nom_parcours', nom_parcours, true, false, NULL
              FROM all_itineraries
    UNION ALL SELECT 'itineraries', origin, row_id, 'createur_id', createur_id::TEXT, true, false, 'accounts'
              FROM all_itineraries
    UNION ALL SELECT 'departments', 'stored', department_id, 'nom_department', nom_department, true, true, NULL
              FROM departments
    UNION ALL SELECT 'communes', 'stored', commune_id, 'code_insee', code_insee, false, true, NULL FROM communes
    UNION ALL SELECT 'communes', 'stored', commune_id, 'department_id', department_id::TEXT, true, false,
                     'departments' FROM communes
    UNION ALL SELECT 'itinerary_stops', 'stored', parcours_site_id, 'parcours_id,site_id',
                     parcours_id || ',' || site_id, false, true, NULL FROM itinerary_stops
    UNION ALL SELECT 'itinerary_stops', 'stored', parcours_site_id, 'parcours_id', parcours_id::TEXT, true, false,
                     'itineraries' FROM itinerary_stops
    UNION ALL SELECT 'itinerary_stops', 'stored', parcours_site_id, 'site_id', site_id::TEXT, true, false, 'sites'
              FROM itinerary_stops
), stored_keys(parent, value) AS (
    SELECT 'roles', role_id::TEXT FROM $roles
    UNION ALL SELECT 'departments', department_id::TEXT FROM departments
    UNION ALL SELECT 'communes', commune_id::TEXT FROM communes
    UNION ALL SELECT 'accounts', user_id::TEXT FROM accounts
    UNION ALL SELECT 'sites', site_id::TEXT FROM sites
    UNION ALL SELECT 'itineraries', parcours_id::TEXT FROM itineraries
)
SELECT table_name, origin, row_id, column_name, rule FROM (
    SELECT *, 'not_null' AS rule FROM cells WHERE is_required AND value IS NULL
    UNION ALL SELECT *, 'unique' FROM cells WHERE is_unique
              QUALIFY count(value) OVER (PARTITION BY table_name, column_name, value) > 1
    UNION ALL SELECT *, 'foreign_key' FROM cells ANTI JOIN stored_keys USING (parent, value)
              WHERE parent IS NOT NULL AND value IS NOT NULL
)
