WITH applied AS (
    SELECT parcours_id, arg_max(nom, request_id) AS nom, count(nom) AS n
    FROM $requests WHERE kind = 'update_itinerary' GROUP BY parcours_id
)
SELECT parcours_id, coalesce(nom, nom_parcours) AS nom_parcours, createur_id, updated_at, coalesce(n, 0) AS n_applied
FROM itineraries LEFT JOIN applied USING (parcours_id)
