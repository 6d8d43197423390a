SELECT * FROM web_fetches
WHERE feed = 'labels' AND http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
