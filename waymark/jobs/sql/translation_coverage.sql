WITH offers AS (
    SELECT nom_commune, list(DISTINCT nom_commune_breton) AS names
    FROM $clean_translations WHERE nom_commune <> '' AND nom_commune_breton <> '' GROUP BY nom_commune
), assessed AS (
    SELECT *, (SELECT count(*) FROM sites s WHERE s.commune_id = c.commune_id AND deleted_at IS NULL) AS n_sites
    FROM communes c LEFT JOIN offers USING (nom_commune)
)
SELECT department_id, count(commune_id) AS n_communes, count(names) AS n_offered,
       count(*) FILTER (len(names) > 1) AS n_ambiguous,
       count(names) FILTER (nom_commune_breton IS NULL OR NOT list_contains(names, nom_commune_breton)) AS n_stale,
       sum(if(names IS NULL, 0, n_sites)) / nullif(sum(n_sites), 0) AS site_share
FROM departments LEFT JOIN assessed USING (department_id) GROUP BY department_id
