WITH wide AS MATERIALIZED $ordered_wide_table, changes(table_name, inserted, updated) AS (
    SELECT 'roles', 3, 0
    UNION ALL SELECT 'departments', count(*) FILTER (outcome = 'inserted'), count(*) FILTER (outcome = 'updated')
              FROM $upserted_departments
    UNION ALL SELECT 'communes', count(*) FILTER (is_new), 0 FROM $extended_communes
    UNION ALL SELECT 'sites', count(site_id), 0 FROM $assessed_sites
)
SELECT table_name, if(table_name = 'roles', 0, n_rows) AS n_before, coalesce(inserted, 0) AS n_inserted,
       coalesce(updated, 0) AS n_updated, n_before + n_inserted AS n_after
FROM $create_catalog LEFT JOIN changes USING (table_name)
