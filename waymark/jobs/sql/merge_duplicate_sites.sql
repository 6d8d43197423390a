WITH namesakes AS MATERIALIZED (
    SELECT site_id, prestataire_id, latitude, longitude,
           if($is_located, floor(latitude * 1600), NULL) AS y, if($is_located, floor(longitude * 1600), NULL) AS x,
           min(site_id) OVER (PARTITION BY commune_id, name, coalesce(description, '')) AS kin
    FROM (SELECT *, trim(regexp_replace(lower(nom_site), '[^\pL\pN]+', ' ', 'g')) AS name FROM sites)
    WHERE deleted_at IS NULL AND name <> ''
), firsts AS MATERIALIZED (
    FROM namesakes WHERE x IS NOT NULL QUALIFY site_id = min(site_id) OVER (PARTITION BY kin, x, y)
), wishes AS MATERIALIZED (
    SELECT kin, a.x, a.y, a.site_id AS own, min(b.site_id) AS wish
    FROM firsts a JOIN firsts b USING (kin)
    WHERE abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND $metres_from_a_to_b <= 100 GROUP BY ALL
), cells AS (
    SELECT kin, x, y, if(wish IN (SELECT own FROM wishes WHERE own = wish), wish, own) AS spot FROM wishes
), placed AS (
    SELECT site_id, prestataire_id,
           coalesce(spot, if(count(DISTINCT spot) OVER kins <= 1, coalesce(min(spot) OVER kins, kin), NULL)) AS place
    FROM namesakes LEFT JOIN cells USING (kin, x, y) WINDOW kins AS (PARTITION BY kin)
), same AS (
    FROM placed WHERE place IS NOT NULL
    QUALIFY prestataire_id IS NULL OR prestataire_id = arg_min(prestataire_id, site_id) OVER (PARTITION BY place)
)
SELECT site_id, min(site_id) OVER (PARTITION BY place) AS kept_site_id FROM same QUALIFY kept_site_id <> site_id
