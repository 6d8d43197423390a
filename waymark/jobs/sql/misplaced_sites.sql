WITH positioned AS MATERIALIZED (
    SELECT site_id, commune_id, latitude, longitude FROM sites WHERE deleted_at IS NULL
), centres AS (
    SELECT commune_id, avg(p.latitude) AS latitude, avg(p.longitude) AS longitude
    FROM (SELECT *, count(*) OVER (PARTITION BY floor(latitude), floor(longitude)) AS n_around
          FROM positioned WHERE $is_located) p
    GROUP BY commune_id, floor(p.latitude), floor(p.longitude)
    QUALIFY row_number() OVER (PARTITION BY commune_id ORDER BY count(*) DESC, max(n_around) DESC, max(site_id) DESC) = 1
), readings AS (
    SELECT *, false AS is_swapped FROM positioned
    UNION ALL SELECT site_id, commune_id, longitude, latitude, true FROM positioned
), distances AS (
    SELECT site_id, max(km) FILTER (NOT is_swapped) AS distance_km, max(km) FILTER (is_swapped) AS swapped_km
    FROM (SELECT site_id, is_swapped, $metres_from_a_to_b / 1000 AS km
          FROM centres a JOIN (FROM readings WHERE $is_located) b USING (commune_id))
    GROUP BY site_id
)
SELECT positioned.*, distance_km,
       CASE WHEN swapped_km <= 50 THEN 'swapped' WHEN distance_km IS NULL THEN 'impossible' ELSE 'far' END AS verdict
FROM positioned LEFT JOIN distances USING (site_id)
WHERE distance_km > 50 OR (abs(latitude) > 90 AND NOT isnan(latitude)) OR (abs(longitude) > 180 AND NOT isnan(longitude))
