WITH removed AS (
    FROM accounts
    WHERE user_id IN (SELECT user_id FROM $erase_users WHERE status = 'erased')
       OR user_id IN (SELECT row_id FROM $purge_expired WHERE table_name = 'accounts' AND outcome = 'purged')
), logged AS (
    SELECT 'api_requests' AS log, * FROM $requests
    UNION ALL BY NAME SELECT 'admin_requests' AS log, * FROM $back_office_requests
), concerned AS (
    SELECT log, request_id, list(a.user_id ORDER BY a.user_id) AS user_ids
    FROM logged r JOIN removed a
      ON a.user_id IN (r.user_id, r.new_user_id) OR a.username = r.username OR a.password_hash = r.password_hash
    GROUP BY ALL
)
SELECT log, request_id, kind, user_id, if(user_ids IS NULL, username, NULL) AS username,
       if(user_ids IS NULL, password_hash, NULL) AS password_hash, coalesce(user_ids, []) AS removed_user_ids
FROM logged LEFT JOIN concerned USING (log, request_id)
