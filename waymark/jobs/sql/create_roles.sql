SELECT *, if(status = 'created', 3 + count(*) FILTER (status = 'created') OVER (ORDER BY request_id), NULL) AS role_id
FROM (
    SELECT request_id, nom_role,
           CASE WHEN nom_role IS NULL THEN 'invalid'
                WHEN nom_role IN (SELECT nom_role FROM $roles)
                  OR row_number() OVER (PARTITION BY nom_role ORDER BY request_id) > 1 THEN 'taken'
                ELSE 'created' END AS status
    FROM $back_office_requests WHERE kind = 'create_role'
)
