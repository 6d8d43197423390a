SELECT t.*, createur_id, commune_id, latitude, longitude
FROM itinerary_stops t JOIN itineraries i USING (parcours_id) JOIN sites s USING (site_id)
WHERE i.deleted_at IS NULL AND s.deleted_at IS NULL
