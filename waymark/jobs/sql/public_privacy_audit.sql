WITH created AS (
    SELECT parcours_id, username, a.deleted_at AS creator_deleted_at, i.deleted_at
    FROM itineraries i JOIN accounts a ON user_id = createur_id
)
SELECT 'site_name' AS finding, site_id AS row_id FROM $public_sites WHERE regexp_matches(nom_site, $person)
UNION ALL SELECT 'site_description', site_id FROM $public_sites WHERE regexp_matches(description, $person)
UNION ALL SELECT 'creator_name', parcours_id FROM created WHERE NOT regexp_full_match(username, $harmless)
UNION ALL SELECT 'creator_deleted', parcours_id FROM created WHERE creator_deleted_at IS NOT NULL
UNION ALL SELECT 'itinerary_deleted', parcours_id FROM created WHERE deleted_at IS NOT NULL
