SELECT *, row_number() OVER (ORDER BY code_insee NULLS LAST, fetch_id, item_pos) - 1 AS sort_pos
FROM (SELECT *, count(*) OVER (PARTITION BY code_insee) AS group_size FROM $extract_labels QUALIFY group_size > 1)
