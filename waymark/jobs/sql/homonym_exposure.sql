WITH shared AS (
    SELECT nom_commune, count(*) AS n_communes, max(commune_id) AS chosen_commune_id,
           first(code_insee ORDER BY commune_id DESC) AS chosen_code, list(code_insee) AS codes
    FROM communes WHERE regexp_matches(nom_commune, $visible) GROUP BY nom_commune HAVING count(*) > 1
)
SELECT s.nom_commune, n_communes, chosen_commune_id, count(row_pos) AS n_activities,
       count(*) FILTER (list_contains(codes, code_insee) AND code_insee IS DISTINCT FROM chosen_code) AS n_misplaced
FROM shared s LEFT JOIN activity_feed a ON regexp_replace(a.nom_commune, $padding) = s.nom_commune
GROUP BY ALL
