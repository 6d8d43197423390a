WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT site_id, count(*) OVER () AS n FROM sites WHERE deleted_at IS NULL
), legs AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY src) AS n_outgoing FROM (
        SELECT lag(site_id) OVER (PARTITION BY parcours_id ORDER BY ordre_visite NULLS FIRST, site_id) AS src,
               site_id AS dst
        FROM $live_stops QUALIFY src IS NOT NULL)
), scores(step, site_id, score) AS (
    SELECT 0, site_id, 1 / n FROM nodes
    UNION ALL
    SELECT totals.step + 1, nodes.site_id, 0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(stranded, 0) / n)
    FROM nodes
    JOIN (SELECT max(step) AS step, sum(score) FILTER (site_id NOT IN (SELECT src FROM legs)) AS stranded
          FROM scores) totals ON totals.step < 20
    LEFT JOIN (SELECT dst, sum(score / n_outgoing) AS received FROM scores JOIN legs ON src = site_id GROUP BY dst)
         ON dst = nodes.site_id
)
SELECT site_id, score FROM scores WHERE step = 20
