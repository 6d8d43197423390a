WITH raw_activities AS (
    SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude,
                      if(isnan(longitude), NULL, longitude) AS longitude)
    FROM activity_feed
), records(table_name, stage, cells) AS (
    SELECT 'poi_feed', 'raw', list_value(UNPACK(COLUMNS(* EXCLUDE (row_pos))::TEXT)) FROM poi_feed
    UNION ALL SELECT 'poi_feed', 'clean', list_value(UNPACK(COLUMNS(* EXCLUDE (row_pos))::TEXT)) FROM $clean_pois
    UNION ALL SELECT 'activity_feed', 'raw', list_value(UNPACK(COLUMNS(* EXCLUDE (row_pos))::TEXT))
              FROM raw_activities
    UNION ALL SELECT 'activity_feed', 'clean', list_value(UNPACK(COLUMNS(* EXCLUDE (row_pos))::TEXT))
              FROM $clean_activities
    UNION ALL SELECT 'gazetteer', 'raw', list_value(UNPACK(COLUMNS(* EXCLUDE (row_pos))::TEXT)) FROM gazetteer
    UNION ALL SELECT 'gazetteer', 'clean', list_value(UNPACK(COLUMNS(* EXCLUDE (row_pos))::TEXT))
              FROM $clean_gazetteer
)
SELECT table_name, stage, count(*) AS n_rows, max(len(cells))::INTEGER AS n_columns,
       sum(len(cells) - list_count(cells))::BIGINT AS n_missing, count(*) - count(DISTINCT cells) AS n_duplicates
FROM records GROUP BY table_name, stage
