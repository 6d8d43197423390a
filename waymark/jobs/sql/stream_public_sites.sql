WITH next_sites AS MATERIALIZED (
    SELECT p.*, prestataire_id, created_at, deleted_at FROM $patch_sites p JOIN sites USING (site_id)
    ANTI JOIN (FROM api_requests WHERE kind = 'delete_site') USING (site_id)
)
SELECT * FROM (WITH sites AS (FROM next_sites) SELECT * FROM $public_sites)
