WITH RECURSIVE located AS MATERIALIZED (
    SELECT *, floor(latitude * 32) AS y, floor(longitude * 32) AS x FROM sites WHERE deleted_at IS NULL AND $is_located
), dense AS MATERIALIZED (
    SELECT y, x, min(site_id) AS cell FROM located GROUP BY ALL HAVING count(*) >= 3
), links AS MATERIALIZED (
    SELECT a.cell AS src, b.cell AS dst FROM dense a JOIN dense b ON abs(a.y - b.y) <= 1 AND abs(a.x - b.x) <= 1
), reach(cell, other) AS (
    SELECT cell, cell FROM dense UNION SELECT cell, dst FROM reach JOIN links ON src = other
)
SELECT hotspot_id, count(DISTINCT cell) AS n_cells, count(*) AS n_sites, count(DISTINCT commune_id) AS n_communes,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM located JOIN dense USING (y, x) JOIN (SELECT cell, min(other) AS hotspot_id FROM reach GROUP BY cell) USING (cell)
GROUP BY hotspot_id
