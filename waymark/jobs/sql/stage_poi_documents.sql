SELECT row_pos, nom_du_poi AS nom_site, categories_de_poi AS type_site, description,
       try_cast(regexp_extract(latitude, $number) AS DOUBLE) AS latitude,
       try_cast(regexp_extract(longitude, $number) AS DOUBLE) AS longitude,
       code_postal_et_commune AS code_postal_et_nom_commune,
       CASE WHEN coalesce(date_de_mise_a_jour, '') = '' THEN '2024-02-15T00:00:00+00:00'
            WHEN regexp_full_match(date_de_mise_a_jour, '\d{4}-\d\d-\d\d') THEN strftime(
                timezone('UTC', timezone('Europe/Paris', try_cast(date_de_mise_a_jour AS TIMESTAMP))),
                '%Y-%m-%dT%H:%M:%S+00:00')
       END AS updated_at
FROM poi_feed
