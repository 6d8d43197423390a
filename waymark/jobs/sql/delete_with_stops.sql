SELECT * FROM itinerary_stops
WHERE parcours_id NOT IN (
          SELECT parcours_id FROM api_requests JOIN itineraries USING (parcours_id) WHERE kind = 'delete_itinerary')
  AND site_id NOT IN (SELECT site_id FROM api_requests JOIN sites USING (site_id) WHERE kind = 'delete_site')
