WITH routes AS (
    SELECT parcours_id, list(struct_pack(site_id, ordre_visite, longitude, latitude) ORDER BY stop_rank) AS route
    FROM $itinerary_stop_details GROUP BY parcours_id
)
SELECT parcours_id, nom_parcours, createur_id, username AS createur_nom, coalesce(route, []) AS sites
FROM itineraries JOIN accounts ON user_id = createur_id LEFT JOIN routes USING (parcours_id)
