SELECT request_id, i.* FROM $requests JOIN $nested_itineraries i USING (parcours_id) WHERE kind = 'get_itinerary'
