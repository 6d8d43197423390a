SELECT row_pos, nom_site, type_site, latitude, longitude, description, count(*) OVER same AS n_seen
FROM $poi_identities
WINDOW same AS (PARTITION BY nom_site, type_site, latitude, longitude)
QUALIFY row_pos = min(row_pos) OVER same
