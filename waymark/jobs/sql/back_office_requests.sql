SELECT DISTINCT ON (request_id) * FROM admin_requests
