WITH known_roles AS (
    FROM $roles UNION ALL SELECT role_id, nom_role FROM $create_roles WHERE status = 'created'
), assessed AS (
    SELECT request_id, username, role_id, known_roles.nom_role,
           CASE WHEN username IS NULL OR password_hash IS NULL OR role_id IS NULL THEN 'invalid'
                WHEN username IN (SELECT username FROM accounts)
                  OR min(request_id) FILTER (password_hash IS NOT NULL AND known_roles.nom_role IS NOT NULL)
                     OVER (PARTITION BY username) < request_id THEN 'taken'
                WHEN known_roles.nom_role IS NULL THEN 'unknown_role'
                ELSE 'created' END AS status
    FROM $back_office_requests LEFT JOIN known_roles USING (role_id) WHERE kind = 'create_user'
), created AS (
    SELECT request_id,
           (SELECT coalesce(max(user_id), 0) FROM accounts) + row_number() OVER (ORDER BY request_id) AS user_id,
           role_id, nom_role, $run_time AS created_at
    FROM assessed WHERE status = 'created'
)
SELECT * FROM (SELECT request_id, username, status FROM assessed) LEFT JOIN created USING (request_id)
