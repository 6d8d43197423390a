WITH counts AS (SELECT count(*) AS n_documents, count(COLUMNS(*)) FROM $stage_poi_documents)
SELECT field, if(field IN ('row_pos', 'latitude', 'longitude'), 'number', 'string') AS json_type,
       n_present, n_documents - n_present AS n_absent
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_documents)) INTO NAME field VALUE n_present)
WHERE n_present > 0
