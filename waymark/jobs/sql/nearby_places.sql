WITH located AS MATERIALIZED (FROM sites WHERE deleted_at IS NULL AND $is_located), pairs AS (
    SELECT a.site_id, b.site_id AS place_id, $metres_from_a_to_b AS distance_m
    FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 0.02 AND a.latitude + 0.02
    WHERE a.est_activite AND b.est_lieu AND a.site_id <> b.site_id
)
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY distance_m, place_id)::INTEGER AS place_rank,
       place_id, distance_m
FROM pairs WHERE distance_m <= 2000 QUALIFY place_rank <= 3
