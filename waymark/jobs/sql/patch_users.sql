WITH patches AS (
    SELECT request_id, user_id, nullif(username, '') AS name, nullif(role_id, 0) AS role
    FROM $requests SEMI JOIN accounts USING (user_id) WHERE kind = 'update_user'
), valid AS (
    SELECT *, first(user_id) OVER (PARTITION BY name ORDER BY request_id) AS first_claimant
    FROM patches WHERE role IN (1, 2, 3) OR (role IS NULL AND name IS NOT NULL)
), applied AS (
    SELECT user_id, arg_max(name, request_id) AS name, arg_max(role, request_id) AS role, count(*) AS n
    FROM valid v
    WHERE v.name IS NULL
       OR user_id = coalesce((SELECT min(a.user_id) FROM accounts a WHERE a.username = v.name), first_claimant)
    GROUP BY user_id
)
SELECT user_id, coalesce(name, username) AS username, coalesce(role, role_id) AS role_id,
       if(n > 0, $run_time, updated_at) AS updated_at, coalesce(n, 0) AS n_applied
FROM accounts LEFT JOIN applied USING (user_id)
