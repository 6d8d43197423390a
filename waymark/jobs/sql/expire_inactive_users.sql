SELECT user_id, greatest(
           created_at, updated_at,
           (SELECT max(greatest(s.created_at, s.updated_at)) FROM sites s WHERE prestataire_id = a.user_id),
           (SELECT max(greatest(i.created_at, i.updated_at)) FROM itineraries i WHERE createur_id = a.user_id),
           (SELECT max(requested_at) FROM api_requests r WHERE r.user_id = a.user_id),
           (SELECT max(requested_at) FROM api_requests r WHERE r.username = a.username AND kind = 'login')
       ) AS last_active_at
FROM accounts a
WHERE deleted_at IS NULL AND role_id <> 1 AND last_active_at < $run_time - to_hours(3 * 365 * 24)
