WITH accepted AS (
    SELECT *, coalesce(list_contains(set_fields, 'password_hash'), false) AS sets_hash,
           coalesce(list_contains(set_fields, 'anonymized'), false) AS sets_flag,
           coalesce(list_contains(set_fields, 'deleted_at'), false) AS sets_time
    FROM $back_office_requests
    WHERE kind = 'set_account_state' AND (sets_hash OR sets_flag OR sets_time)
      AND NOT (sets_hash AND password_hash IS NULL)
), versions AS (
    SELECT user_id, password_hash, anonymized, deleted_at, $run_time AS updated_at, request_id, sets_hash, sets_flag,
           sets_time
    FROM accepted SEMI JOIN accounts USING (user_id)
    UNION ALL SELECT user_id, password_hash, anonymized, deleted_at, updated_at, NULL, true, true, true FROM accounts
)
SELECT user_id,
       first(password_hash ORDER BY request_id DESC NULLS LAST) FILTER (sets_hash) AS password_hash,
       first(anonymized ORDER BY request_id DESC NULLS LAST) FILTER (sets_flag) AS anonymized,
       first(deleted_at ORDER BY request_id DESC NULLS LAST) FILTER (sets_time) AS deleted_at,
       first(updated_at ORDER BY request_id DESC NULLS LAST) AS updated_at,
       count(request_id) AS n_applied
FROM versions GROUP BY user_id
