WITH counted AS (
    SELECT DISTINCT user_id,
           (SELECT count(*) FROM itineraries WHERE createur_id = r.user_id) AS n_itineraries,
           (SELECT count(*) FROM sites WHERE prestataire_id = r.user_id) AS n_sites,
           user_id IN (SELECT user_id FROM accounts) AS is_stored
    FROM api_requests r WHERE kind = 'erase_user' AND user_id IS NOT NULL
)
SELECT user_id,
       CASE WHEN NOT is_stored THEN 'not_found' WHEN n_itineraries > 0 THEN 'blocked' ELSE 'erased' END AS status,
       if(status = 'blocked', n_itineraries, 0) AS n_blocking, if(status = 'erased', n_sites, 0) AS n_sites_released
FROM counted
