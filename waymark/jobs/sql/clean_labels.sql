SELECT fetch_id, item_pos, code_insee, regexp_replace(coalesce(nom_commune, 'Inconnu'), $padding) AS nom_commune,
       true AS label_cite_caractere
FROM $extract_labels
QUALIFY row_number() OVER (PARTITION BY code_insee ORDER BY fetch_id, item_pos) = 1
