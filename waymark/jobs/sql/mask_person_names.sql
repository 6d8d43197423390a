WITH texts AS (
    SELECT 'poi' AS origin, row_pos, nom_du_poi AS name, description AS text, 'Site touristique #' || row_pos AS mask
    FROM poi_feed
    UNION ALL
    SELECT 'activity', row_pos, nom_site, description, 'Activité touristique #' || (row_pos + 1) FROM activity_feed
)
SELECT origin, row_pos, if(regexp_matches(name, $person), mask, name) AS nom_site,
       CASE WHEN regexp_matches(text, $person) THEN 'Description disponible sur demande'
            WHEN regexp_matches(text, $visible) THEN text ELSE 'Description non renseignée' END AS description,
       coalesce(regexp_matches(name, $person) OR regexp_matches(text, $person), false) AS anonymized
FROM texts
