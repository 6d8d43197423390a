WITH counting AS (
    SELECT fetch_id, fetched_at FROM $label_responses
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT code_insee, count(DISTINCT fetch_id) AS n_urls, max(fetched_at) AS last_seen_at
FROM counting JOIN $extract_labels USING (fetch_id) WHERE code_insee <> '' GROUP BY code_insee
