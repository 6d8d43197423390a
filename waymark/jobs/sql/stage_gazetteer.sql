WITH complete AS (
    SELECT row_pos, regexp_replace(COLUMNS(* EXCLUDE (row_pos)), $padding)
    FROM gazetteer WHERE COLUMNS(*) IS NOT NULL
), codes AS (
    SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY code_department ORDER BY row_pos) = 1
), staged_departments AS (
    SELECT row_number() OVER (ORDER BY row_pos) AS department_id, code_department, nom_department
    FROM (SELECT * FROM codes QUALIFY row_number() OVER (PARTITION BY nom_department ORDER BY row_pos) = 1)
), firsts AS (
    SELECT c.row_pos, c.code_insee, c.nom_commune, d.*
    FROM complete c JOIN staged_departments d USING (code_department)
    QUALIFY row_number() OVER (PARTITION BY code_insee ORDER BY row_pos) = 1
)
SELECT row_number() OVER (ORDER BY row_pos) AS commune_id, * EXCLUDE (row_pos) FROM firsts
