WITH assessed AS (
    SELECT *, row_number() OVER (PARTITION BY feed, url ORDER BY fetched_at DESC, fetch_id DESC) AS age,
           if(feed = 'labels', fetch_id IN (SELECT fetch_id FROM $label_responses),
              http_status = 200 AND body <> '') AS usable
    FROM web_fetches
), chosen AS (
    SELECT feed, url, min(age) FILTER (usable) AS age, arg_min(fetch_id, age) FILTER (usable) AS fetch_id,
           max(fetched_at) FILTER (usable) AS fetched_at
    FROM assessed GROUP BY feed, url
), extracted AS (
    SELECT fetch_id FROM $extract_labels UNION ALL SELECT fetch_id FROM $extract_translations
)
SELECT feed, url, CASE WHEN age = 1 THEN 'live' WHEN age > 1 THEN 'snapshot' ELSE 'empty' END AS used,
       fetch_id, fetched_at, (SELECT count(*) FROM extracted e WHERE e.fetch_id = chosen.fetch_id) AS n_rows
FROM chosen
