WITH marked AS (
    SELECT username, requested_at,
           epoch(requested_at) - epoch(lag(requested_at) OVER (PARTITION BY username ORDER BY requested_at)) AS pause
    FROM $requests WHERE kind = 'login' AND username IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 600) OVER (PARTITION BY username ORDER BY requested_at) AS burst FROM marked
)
SELECT username, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS n_attempts
FROM numbered GROUP BY username, burst HAVING count(*) > 5
