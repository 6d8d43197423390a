WITH feeds AS (
    SELECT 'poi_feed' AS table_name, row_pos, nom_du_poi AS nom_site, description FROM poi_feed
    UNION ALL SELECT 'activity_feed', row_pos, nom_site, description FROM activity_feed
), sides AS (
    SELECT *, 'head' AS side FROM feeds QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY row_pos) <= 10
    UNION ALL
    SELECT *, 'tail' FROM feeds QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY row_pos DESC) <= 10
)
SELECT table_name, side, row_number() OVER (PARTITION BY table_name, side ORDER BY row_pos)::INTEGER AS side_pos,
       row_pos, nom_site, description
FROM sides
