WITH counted AS (
    SELECT department_id, site_id, count(DISTINCT parcours_id) AS n_itineraries,
           count(DISTINCT createur_id) AS n_creators
    FROM $live_stops JOIN $list_communes USING (commune_id) GROUP BY ALL
)
SELECT department_id,
       row_number() OVER (PARTITION BY department_id
                          ORDER BY n_itineraries DESC, n_creators DESC, site_id)::INTEGER AS site_rank,
       site_id, n_itineraries, n_creators
FROM counted QUALIFY site_rank <= 10
