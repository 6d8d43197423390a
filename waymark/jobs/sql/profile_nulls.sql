SELECT table_name, column_name, count(*) FILTER (is_missing) AS n_missing,
       100::DOUBLE * n_missing / count(*) AS pct_missing
FROM $missing_cells GROUP BY table_name, column_name HAVING n_missing > 0
