WITH assessed AS (
    SELECT *, NOT regexp_full_match(username, $harmless) AS identifiable,
           CASE WHEN NOT identifiable OR deleted_at IS NOT NULL OR anonymized THEN 'kept'
                WHEN 'user_' || user_id IN (SELECT username FROM accounts o WHERE o.user_id <> a.user_id)
                    THEN 'collision'
                ELSE 'renamed' END AS status
    FROM accounts a
)
SELECT user_id, identifiable, status, if(status = 'renamed', 'user_' || user_id, username) AS username,
       if(status = 'renamed', true, anonymized) AS anonymized,
       if(status = 'renamed', $run_time, updated_at) AS updated_at
FROM assessed
