SELECT DISTINCT ON (request_id) * FROM api_requests
