-- Needs the ordered wide table as "wide".
WITH firsts AS (
    SELECT * FROM wide
    QUALIFY row_number() OVER (
        PARTITION BY nom_site, est_activite, est_lieu, description, latitude, longitude, nom_commune,
                     created_at, updated_at, anonymized
        ORDER BY place) = 1
), commune_ids AS (
    SELECT nom_commune, max(commune_id) AS commune_id FROM $extended_communes WHERE nom_commune <> '' GROUP BY ALL
), assessed AS (
    SELECT f.*, c.commune_id,
           CASE WHEN nom_site = '' THEN 'blank_name'
                WHEN c.commune_id IS NULL THEN 'unresolved_commune'
                WHEN EXISTS (
                    SELECT 1 FROM sites s
                    WHERE s.nom_site = f.nom_site AND s.est_activite = f.est_activite AND s.est_lieu = f.est_lieu
                      AND s.description = f.description AND s.latitude = f.latitude AND s.longitude = f.longitude
                      AND s.commune_id = c.commune_id AND s.created_at = f.created_at
                      AND s.updated_at = f.updated_at AND s.anonymized = f.anonymized) THEN 'already_stored'
                ELSE 'loaded' END AS fate
    FROM firsts f LEFT JOIN commune_ids c USING (nom_commune)
)
SELECT *, if(fate = 'loaded', (SELECT coalesce(max(site_id), 0) FROM sites)
                              + row_number() OVER (PARTITION BY fate ORDER BY place), NULL) AS site_id
FROM assessed
