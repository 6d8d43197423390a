SELECT request_id, a.user_id, username, a.password_hash, nom_role, deleted_at
FROM accounts a JOIN $roles USING (role_id) JOIN $requests USING (username) WHERE kind = 'login'
