SELECT user_id, username, role_id, nom_role, anonymized, created_at, updated_at
FROM accounts JOIN $roles USING (role_id) WHERE deleted_at IS NULL
