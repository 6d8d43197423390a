WITH valid_user_patches AS (
    SELECT *, first(user_id) OVER (PARTITION BY name ORDER BY request_id) AS first_claimant
    FROM (SELECT request_id, user_id, nullif(username, '') AS name, nullif(role_id, 0) AS role
          FROM $requests SEMI JOIN accounts USING (user_id) WHERE kind = 'update_user')
    WHERE role IN (1, 2, 3) OR (role IS NULL AND name IS NOT NULL)
), accepted(table_name, row_id, request_id, field) AS (
    -- A field is (name, whether the request sets it, its value there, its stored value), the values as text.
    SELECT 'accounts', user_id, request_id, unnest([
               ('username', name IS NOT NULL, name, username), ('role_id', role IS NOT NULL, role::TEXT, role_id::TEXT)
           ])
    FROM valid_user_patches v JOIN accounts USING (user_id)
    WHERE name IS NULL
       OR user_id = coalesce((SELECT min(a.user_id) FROM accounts a WHERE a.username = v.name), first_claimant)
    UNION ALL
    SELECT 'accounts', user_id, request_id, unnest([
               ('password_hash', list_contains(set_fields, 'password_hash'), r.password_hash, a.password_hash),
               ('anonymized', list_contains(set_fields, 'anonymized'), r.anonymized::TEXT, a.anonymized::TEXT),
               ('deleted_at', list_contains(set_fields, 'deleted_at'), r.deleted_at::TEXT, a.deleted_at::TEXT)
           ])
    FROM $back_office_requests r JOIN accounts a USING (user_id)
    WHERE kind = 'set_account_state' AND NOT (list_contains(set_fields, 'password_hash') AND r.password_hash IS NULL)
    UNION ALL
    SELECT 'sites', site_id, request_id, unnest([
               ('nom_site', nom IS NOT NULL, nom, nom_site),
               ('description', r.description IS NOT NULL, r.description, s.description),
               ('commune_id', r.commune_id IS NOT NULL, r.commune_id::TEXT, s.commune_id::TEXT),
               ('est_activite', r.est_activite IS NOT NULL, r.est_activite::TEXT, s.est_activite::TEXT),
               ('est_lieu', r.est_lieu IS NOT NULL, r.est_lieu::TEXT, s.est_lieu::TEXT),
               ('latitude', r.latitude IS NOT NULL, (r.latitude + 0)::TEXT, (s.latitude + 0)::TEXT),
               ('longitude', r.longitude IS NOT NULL, (r.longitude + 0)::TEXT, (s.longitude + 0)::TEXT)
           ])
    FROM $requests r JOIN sites s USING (site_id)
    WHERE kind = 'update_site' AND (r.commune_id IS NULL OR r.commune_id IN (SELECT commune_id FROM communes))
    UNION ALL
    SELECT 'itineraries', parcours_id, request_id, ('nom_parcours', nom IS NOT NULL, nom, nom_parcours)
    FROM $requests JOIN itineraries USING (parcours_id) WHERE kind = 'update_itinerary'
)
SELECT table_name, row_id, field[1] AS column_name, request_id, row_number() OVER in_order AS version,
       lead(request_id) OVER in_order AS superseded_by,
       field[3] IS DISTINCT FROM lag(field[3], 1, field[4]) OVER in_order AS changed
FROM accepted WHERE field[2]
WINDOW in_order AS (PARTITION BY table_name, row_id, field[1] ORDER BY request_id)
