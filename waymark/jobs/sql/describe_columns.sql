-- The extra row of nulls counts for nothing, but gives every column a row even if there are no sites.
WITH padded AS (FROM sites UNION ALL BY NAME SELECT NULL AS site_id), frequencies AS (
    SELECT column_name, value, count(value) AS n
    FROM (SELECT COLUMNS('nom_site|description|est_activite|est_lieu|anonymized')::TEXT FROM padded)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
)
SELECT column_name, sum(n)::BIGINT AS n_values, count(value) AS n_distinct,
       first(value ORDER BY n DESC, value) AS top_value, nullif(max(n), 0) AS top_count
FROM frequencies GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max_value
FROM (SELECT if(isnan(COLUMNS('itude')), NULL, COLUMNS('itude')) FROM padded)
     UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
