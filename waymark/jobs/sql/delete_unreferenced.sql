WITH asked AS (
    SELECT request_id, kind, role_id AS target_id, role_id IN (1, 2, 3) AS is_stored,
           (SELECT count(*) FROM accounts a WHERE a.role_id = r.role_id) AS n
    FROM $requests r WHERE kind = 'delete_role'
    UNION ALL
    SELECT request_id, kind, commune_id, commune_id IN (SELECT commune_id FROM communes),
           (SELECT count(*) FROM sites s WHERE s.commune_id = r.commune_id)
    FROM $requests r WHERE kind = 'delete_commune'
)
SELECT request_id, kind, target_id,
       CASE WHEN is_stored AND n > 0 THEN 'blocked'
            WHEN is_stored AND request_id = min(request_id) OVER (PARTITION BY kind, target_id) THEN 'deleted'
            ELSE 'not_found' END AS status,
       if(is_stored, n, 0) AS n_children
FROM asked
