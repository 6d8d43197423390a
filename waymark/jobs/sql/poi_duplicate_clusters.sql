WITH RECURSIVE parsed AS MATERIALIZED (
    SELECT row_pos, nullif(trim(regexp_replace(lower(nom_site), $non_letters)), '') AS name,
           nullif(code_postal_et_nom_commune, '') AS commune, nullif(latitude, 0) AS y, nullif(longitude, 0) AS x
    FROM $stage_poi_documents
), links AS MATERIALIZED (
    SELECT a.row_pos AS src, b.row_pos AS dst FROM parsed a JOIN parsed b USING (name, commune)
    UNION SELECT a.row_pos, b.row_pos FROM parsed a JOIN parsed b USING (y, x)
), reach(row_pos, other) AS (
    SELECT row_pos, row_pos FROM parsed UNION SELECT row_pos, dst FROM reach JOIN links ON src = other
)
SELECT row_pos, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY row_pos
