SELECT line_id, fields[2] AS updated_at, fields[3] AS nom_site,
       try_cast(regexp_extract(fields[4], $number) AS DOUBLE) AS latitude,
       try_cast(regexp_extract(fields[5], $number) AS DOUBLE) AS longitude,
       fields[6] AS code_insee, fields[7] AS nom_commune, fields[8] AS act_sport, fields[9] AS act_cult,
       fields[10] AS description, fields[11] AS point_geo
FROM $delivered_fields
WHERE line_no <> 0 AND line_text <> '' AND len(fields) <= 12
