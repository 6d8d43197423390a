SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, kind, count(*) AS n_requests,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM $requests GROUP BY ALL
