-- Needs the ordered wide table as "wide".
WITH firsts AS (
    SELECT * FROM wide ANTI JOIN communes USING (code_insee)
    WHERE nom_commune <> '' AND nom_department <> ''
    QUALIFY row_number() OVER (PARTITION BY code_insee ORDER BY place) = 1
), department_ids AS (
    SELECT nom_department, max(department_id) AS department_id FROM $upserted_departments GROUP BY ALL
)
SELECT *, false AS is_new FROM communes
UNION ALL
SELECT (SELECT coalesce(max(commune_id), 0) FROM communes) + row_number() OVER (ORDER BY place),
       nom_commune, nullif(nom_commune_breton, ''), code_insee, label_cite_caractere, department_id, true
FROM firsts JOIN department_ids USING (nom_department)
