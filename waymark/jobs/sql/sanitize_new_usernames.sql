SELECT request_id, NOT regexp_full_match(username, $harmless) AS identifiable,
       if(identifiable, 'user_' || coalesce(user_id, 10000 + (request_id % 90000 + 90000) % 90000),
          username) AS safe_username
FROM $requests WHERE kind IN ('register', 'update_user') AND username IS NOT NULL
