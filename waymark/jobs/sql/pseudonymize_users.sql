WITH assessed AS (
    SELECT *, CASE WHEN username IS NULL THEN 'not_found'
                   WHEN EXISTS (SELECT 1 FROM accounts o
                                WHERE o.username = 'user_' || r.user_id AND o.user_id <> r.user_id) THEN 'collision'
                   ELSE 'renamed' END AS status
    FROM (SELECT DISTINCT user_id FROM api_requests WHERE kind = 'anonymize_user' AND user_id IS NOT NULL) r
    LEFT JOIN accounts USING (user_id)
)
SELECT user_id, status, if(status = 'renamed', 'user_' || user_id, username) AS username,
       if(status = 'renamed', true, anonymized) AS anonymized,
       if(status = 'renamed', $run_time, updated_at) AS updated_at
FROM assessed
