SELECT 'poi_feed' AS table_name, 'row' AS scope, count(*) AS n_rows, count(*) - count(DISTINCT t) AS n_duplicates
FROM (SELECT * EXCLUDE (row_pos) FROM poi_feed) t
UNION ALL SELECT 'activity_feed', 'row', count(*), count(*) - count(DISTINCT t)
          FROM (SELECT * EXCLUDE (row_pos) FROM activity_feed) t
UNION ALL SELECT 'gazetteer', 'row', count(*), count(*) - count(DISTINCT t)
          FROM (SELECT * EXCLUDE (row_pos) FROM gazetteer) t
UNION ALL SELECT 'poi_feed', 'key', count(*), count(*) - count(DISTINCT t)
          FROM (SELECT nom_du_poi, categories_de_poi, latitude, longitude FROM poi_feed) t
UNION ALL SELECT 'gazetteer', 'key', count(*), count(*) - count(DISTINCT t) FROM (SELECT code_insee FROM gazetteer) t
