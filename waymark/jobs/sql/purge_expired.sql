WITH gone_itineraries AS (
    SELECT parcours_id FROM itineraries WHERE deleted_at < $run_time - INTERVAL 720 HOURS
), gone_sites AS (
    SELECT site_id FROM sites WHERE deleted_at < $run_time - INTERVAL 720 HOURS
), expired_users AS (
    SELECT user_id, if(user_id IN (SELECT createur_id FROM itineraries ANTI JOIN gone_itineraries USING (parcours_id)),
                       'blocked', 'purged') AS outcome
    FROM accounts WHERE deleted_at < $run_time - INTERVAL 720 HOURS
)
SELECT 'accounts' AS table_name, user_id AS row_id, outcome FROM expired_users
UNION ALL SELECT 'itineraries', parcours_id, 'purged' FROM gone_itineraries
UNION ALL SELECT 'sites', site_id, 'purged' FROM gone_sites
UNION ALL SELECT 'sites', site_id, 'provider_cleared' FROM sites ANTI JOIN gone_sites USING (site_id)
          WHERE prestataire_id IN (SELECT user_id FROM expired_users WHERE outcome = 'purged')
UNION ALL SELECT 'itinerary_stops', parcours_site_id, 'cascaded' FROM itinerary_stops
          WHERE parcours_id IN (FROM gone_itineraries) OR site_id IN (FROM gone_sites)
