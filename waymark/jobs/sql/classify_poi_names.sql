SELECT row_pos, trim(regexp_replace(lower(coalesce(nom_du_poi, '')), $non_letters)) AS normalized_name,
       regexp_matches(normalized_name, $keywords) AS est_activite, NOT est_activite AS est_lieu
FROM poi_feed
