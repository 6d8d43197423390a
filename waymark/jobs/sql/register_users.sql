WITH assessed AS (
    SELECT request_id, username,
           CASE WHEN username IS NULL OR password_hash IS NULL THEN 'invalid'
                WHEN username IN (SELECT username FROM accounts)
                  OR count(password_hash) OVER (PARTITION BY username ORDER BY request_id) > 1 THEN 'taken'
                ELSE 'created' END AS status
    FROM $requests WHERE kind = 'register'
), created AS (
    SELECT request_id,
           (SELECT coalesce(max(user_id), 0) FROM accounts) + row_number() OVER (ORDER BY request_id) AS user_id,
           2::BIGINT AS role_id, $run_time AS created_at
    FROM assessed WHERE status = 'created'
)
SELECT * FROM assessed LEFT JOIN created USING (request_id)
