SELECT 'poi_feed' AS table_name, * FROM (
    UNPIVOT (SELECT row_pos, COLUMNS(* EXCLUDE (row_pos)) IS NULL FROM poi_feed)
    ON COLUMNS(* EXCLUDE (row_pos)) INTO NAME column_name VALUE is_missing)
UNION ALL SELECT 'activity_feed', * FROM (
    UNPIVOT (SELECT row_pos, COLUMNS(* EXCLUDE (row_pos, latitude, longitude)) IS NULL,
                    if(isnan(COLUMNS('itude')), NULL, COLUMNS('itude')) IS NULL FROM activity_feed)
    ON COLUMNS(* EXCLUDE (row_pos)) INTO NAME column_name VALUE is_missing)
UNION ALL SELECT 'gazetteer', * FROM (
    UNPIVOT (SELECT row_pos, COLUMNS(* EXCLUDE (row_pos)) IS NULL FROM gazetteer)
    ON COLUMNS(* EXCLUDE (row_pos)) INTO NAME column_name VALUE is_missing)
