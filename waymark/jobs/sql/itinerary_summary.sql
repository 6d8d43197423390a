WITH good AS MATERIALIZED $live_stops, route AS (
    SELECT *, row_number() OVER (PARTITION BY parcours_id ORDER BY ordre_visite NULLS FIRST, site_id) AS place
    FROM good WHERE $is_located
), legs AS (
    SELECT a.parcours_id, $metres_from_a_to_b / 1000 AS km
    FROM route a JOIN route b ON b.parcours_id = a.parcours_id AND b.place = a.place + 1
)
SELECT parcours_id, coalesce(n, 0) AS n_stops, n_stops - coalesce(n_good, 0) AS n_dead_stops,
       coalesce(n_places, 0) AS n_communes, coalesce(km, 0) AS length_km, longest_leg_km
FROM itineraries
LEFT JOIN (SELECT parcours_id, count(*) AS n FROM itinerary_stops GROUP BY ALL) USING (parcours_id)
LEFT JOIN (SELECT parcours_id, count(*) AS n_good, count(DISTINCT commune_id) AS n_places FROM good GROUP BY ALL)
     USING (parcours_id)
LEFT JOIN (SELECT parcours_id, sum(km) AS km, max(km) AS longest_leg_km FROM legs GROUP BY ALL) USING (parcours_id)
WHERE deleted_at IS NULL
