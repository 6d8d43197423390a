SELECT request_id, i.* FROM $requests JOIN $public_itineraries i USING (parcours_id) WHERE kind = 'get_itinerary'
