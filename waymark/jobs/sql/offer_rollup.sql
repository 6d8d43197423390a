SELECT ['commune', 'department', NULL, 'all'][grouping(department_id, commune_id) + 1] AS level,
       department_id, commune_id, count(*) AS n_sites, count(*) FILTER (est_activite) AS n_activities,
       count(*) FILTER (est_lieu) AS n_places, count(*) FILTER (anonymized) AS n_anonymized,
       count(*) FILTER (label_cite_caractere) AS n_labelled, count(DISTINCT prestataire_id) AS n_providers
FROM sites JOIN $list_communes USING (commune_id) WHERE deleted_at IS NULL
GROUP BY ROLLUP (department_id, commune_id)
