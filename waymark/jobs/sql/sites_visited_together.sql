WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY site_id) AS n_itineraries
    FROM (SELECT DISTINCT parcours_id, site_id FROM $live_stops)
), pairs AS (
    SELECT a.site_id, b.site_id AS other_site_id, count(*) AS n_together, count(*) / min(a.n_itineraries) AS share
    FROM members a JOIN members b USING (parcours_id) WHERE a.site_id <> b.site_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY n_together DESC, other_site_id)::INTEGER AS pair_rank,
       other_site_id, n_together, share
FROM pairs QUALIFY pair_rank <= 5
