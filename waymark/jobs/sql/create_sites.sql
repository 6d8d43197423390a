WITH assessed AS (
    SELECT *, CASE WHEN nom IS NULL OR commune_id IS NULL THEN 'invalid'
                   WHEN commune_id NOT IN (SELECT commune_id FROM communes) THEN 'unknown_commune'
                   WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts) THEN 'unknown_provider'
                   ELSE 'created' END AS status
    FROM $requests WHERE kind = 'create_site'
), created AS (
    SELECT request_id,
           (SELECT coalesce(max(site_id), 0) FROM sites) + row_number() OVER (ORDER BY request_id) AS site_id,
           nom AS nom_site, commune_id, user_id AS prestataire_id, coalesce(est_activite, false) AS est_activite,
           coalesce(est_lieu, false) AS est_lieu, description, latitude, longitude, $run_time AS created_at
    FROM assessed WHERE status = 'created'
)
SELECT * FROM (SELECT request_id, status FROM assessed) LEFT JOIN created USING (request_id)
