WITH first_per_user AS (
    SELECT * FROM $requests
    WHERE kind = 'rekey_user' AND user_id IN (SELECT user_id FROM accounts)
      AND new_user_id NOT IN (SELECT user_id FROM accounts)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY request_id) = 1
), moves AS (
    SELECT user_id AS old_user_id, new_user_id FROM first_per_user
    QUALIFY row_number() OVER (PARTITION BY new_user_id ORDER BY request_id) = 1
), links(table_name, row_id, old_user_id) AS (
    SELECT 'accounts', user_id, user_id FROM accounts
    UNION ALL SELECT 'sites', site_id, prestataire_id FROM sites
    UNION ALL SELECT 'itineraries', parcours_id, createur_id FROM itineraries
)
SELECT links.*, new_user_id FROM links JOIN moves USING (old_user_id)
