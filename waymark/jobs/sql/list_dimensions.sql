SELECT 'department' AS dimension, department_id AS member_id, nom_department AS nom,
       nom_department_breton AS nom_breton
FROM departments
UNION ALL SELECT 'role', role_id, nom_role, NULL FROM $roles
