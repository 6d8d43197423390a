WITH wanted AS (FROM $requests WHERE kind = 'create_itinerary'), visits AS (
    SELECT request_id, unnest(stops, recursive := true), generate_subscripts(stops, 1) AS list_pos FROM wanted
), assessed AS (
    SELECT *, CASE WHEN nom IS NULL OR user_id IS NULL OR request_id IN (
                       SELECT request_id FROM visits WHERE site_id IS NULL OR ordre_visite IS NULL) THEN 'invalid'
                   WHEN user_id NOT IN (SELECT user_id FROM accounts) THEN 'unknown_creator'
                   WHEN request_id IN (SELECT request_id FROM visits ANTI JOIN sites USING (site_id))
                       THEN 'unknown_site'
                   WHEN request_id IN (SELECT request_id FROM visits GROUP BY request_id, site_id HAVING count(*) > 1)
                       THEN 'repeated_site'
                   ELSE 'created' END AS status
    FROM wanted
), numbered AS (
    SELECT *, (SELECT coalesce(max(parcours_site_id), 0) FROM itinerary_stops)
              + row_number() OVER (ORDER BY request_id, list_pos) AS parcours_site_id
    FROM visits WHERE request_id IN (SELECT request_id FROM assessed WHERE status = 'created')
), created AS (
    SELECT request_id,
           (SELECT coalesce(max(parcours_id), 0) FROM itineraries)
           + row_number() OVER (ORDER BY request_id) AS parcours_id,
           nom AS nom_parcours, user_id AS createur_id,
           (SELECT coalesce(list(struct_pack(n.parcours_site_id, n.site_id, n.ordre_visite) ORDER BY list_pos), [])
            FROM numbered n WHERE n.request_id = assessed.request_id) AS stops
    FROM assessed WHERE status = 'created'
)
SELECT * FROM (SELECT request_id, status FROM assessed) LEFT JOIN created USING (request_id)
