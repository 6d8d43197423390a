WITH wide AS MATERIALIZED $ordered_wide_table,
next_departments AS MATERIALIZED $upserted_departments,
next_communes AS MATERIALIZED $extended_communes,
next_sites AS MATERIALIZED (
    SELECT * FROM sites UNION ALL BY NAME SELECT * FROM $assessed_sites WHERE fate = 'loaded'
)
SELECT * FROM (
    WITH departments AS (FROM next_departments), communes AS (FROM next_communes), sites AS (FROM next_sites)
    SELECT * FROM $public_sites
)
