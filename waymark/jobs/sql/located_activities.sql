WITH parsed AS (
    SELECT * REPLACE (coalesce(nom_commune, 'Inconnu') AS nom_commune,
                      if(isnan(latitude), NULL, latitude) AS latitude,
                      if(isnan(longitude), NULL, longitude) AS longitude),
           [try_cast(regexp_extract(part, $number) AS DOUBLE) FOR part IN string_split(point_geo, ',')] AS point
    FROM $dated_activities
), assessed AS (
    SELECT *, (coalesce(latitude, 0) = 0 OR coalesce(longitude, 0) = 0)
              AND len(point) = 2 AND list_count(point) = 2 AS is_repaired
    FROM parsed
), repaired AS (
    SELECT * REPLACE (if(is_repaired, point[1], latitude) AS latitude,
                      if(is_repaired, point[2], longitude) AS longitude)
    FROM assessed
)
SELECT * FROM repaired WHERE latitude IS NOT NULL AND longitude IS NOT NULL
