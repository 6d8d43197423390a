WITH wide AS MATERIALIZED $ordered_wide_table
SELECT nom_commune, count(DISTINCT row_pos) FILTER (origin = 'poi') AS n_pois,
       count(DISTINCT row_pos) FILTER (origin = 'activity') AS n_activities
FROM wide WHERE nom_commune = '' OR nom_commune NOT IN (SELECT nom_commune FROM $extended_communes)
GROUP BY nom_commune
