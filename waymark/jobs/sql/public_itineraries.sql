SELECT * REPLACE (
    [{site_id: s.site_id, ordre_visite: s.ordre_visite, longitude: NULL::DOUBLE, latitude: NULL::DOUBLE}
     FOR s IN sites] AS sites)
FROM $nested_itineraries
