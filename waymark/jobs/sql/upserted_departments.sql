-- Needs the ordered wide table as "wide".
WITH pairs AS (
    SELECT nom_department, nom_department_breton, min(place) AS place
    FROM (SELECT nom_department, nom_department_breton, place FROM wide
          UNION ALL SELECT 'Côtes-d''Armor', 'Aodoù-an-Arvor', (SELECT count(*) + 1 FROM wide))
    WHERE nom_department <> '' GROUP BY ALL
), incoming AS (
    SELECT nom_department, nullif(arg_max(nom_department_breton, place), '') AS breton, min(place) AS place
    FROM pairs GROUP BY nom_department
)
SELECT department_id, nom_department, if(place IS NULL, d.nom_department_breton, breton) AS nom_department_breton,
       if(place IS NOT NULL AND breton IS DISTINCT FROM d.nom_department_breton, 'updated', 'unchanged') AS outcome
FROM departments d LEFT JOIN incoming USING (nom_department)
UNION ALL
SELECT (SELECT coalesce(max(department_id), 0) FROM departments) + row_number() OVER (ORDER BY place),
       nom_department, breton, 'inserted'
FROM incoming ANTI JOIN departments USING (nom_department)
