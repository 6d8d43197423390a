SELECT 'poi_feed' AS table_name, column_name, value
FROM poi_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_pos))))
UNION ALL SELECT 'activity_feed', column_name, value
FROM activity_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_pos, latitude, longitude))))
UNION ALL SELECT 'gazetteer', column_name, value
FROM gazetteer UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_pos))))
