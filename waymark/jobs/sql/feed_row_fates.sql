WITH wide AS MATERIALIZED $ordered_wide_table, early AS (
    SELECT 'poi' AS origin, f.row_pos,
           CASE WHEN d.row_pos IS NULL THEN 'duplicate_in_feed' WHEN d.nom_site IS NULL THEN 'no_name' END AS fate
    FROM poi_feed f LEFT JOIN $distinct_pois d ON d.row_pos = f.row_pos
    UNION ALL
    SELECT 'activity', f.row_pos,
           CASE WHEN l.row_pos IS NULL THEN 'no_coordinates' WHEN c.row_pos IS NULL THEN 'duplicate_in_feed'
                WHEN c.nom_commune = '' THEN 'no_commune' END
    FROM activity_feed f
    LEFT JOIN $located_activities l ON l.row_pos = f.row_pos
    LEFT JOIN $clean_activities c ON c.row_pos = f.row_pos
)
SELECT origin, row_pos, coalesce(early.fate, j.fate, 'duplicate_at_load') AS fate, site_id
FROM early LEFT JOIN $assessed_sites j USING (origin, row_pos)
