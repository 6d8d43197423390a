SELECT request_id, u.* FROM $requests JOIN $list_users u USING (user_id)
