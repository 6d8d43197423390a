WITH wide AS MATERIALIZED $ordered_wide_table
SELECT site_id, origin, row_pos, nom_site, est_activite, est_lieu, description, latitude, longitude, commune_id,
       created_at, updated_at, anonymized
FROM $assessed_sites WHERE fate = 'loaded'
