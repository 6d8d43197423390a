WITH points AS (
    SELECT *, trim(regexp_replace(lower(nom_site), $non_letters)) AS name
    FROM (SELECT true AS is_poi, row_pos, nom_site, latitude, longitude FROM $stage_poi_documents
          UNION ALL SELECT false, row_pos, nom_site, latitude, longitude FROM activity_feed)
    WHERE $is_located AND name <> ''
), pairs AS (
    SELECT a.row_pos AS activity_pos, b.row_pos AS poi_pos, $metres_from_a_to_b AS distance_m
    FROM points a JOIN points b USING (name) WHERE NOT a.is_poi AND b.is_poi
)
SELECT *, count(*) OVER (PARTITION BY activity_pos) AS n_matches FROM pairs WHERE distance_m <= 500
QUALIFY row_number() OVER (PARTITION BY activity_pos ORDER BY distance_m, poi_pos) = 1
