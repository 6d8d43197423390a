WITH named AS (SELECT DISTINCT user_id, true AS is_named FROM api_requests WHERE kind = 'delete_user')
SELECT user_id, username, updated_at, if(is_named, $run_time, deleted_at) AS deleted_at,
       coalesce(is_named, false) AS was_requested
FROM accounts LEFT JOIN named USING (user_id)
