SELECT table_name, floor(row_pos / 1000)::BIGINT AS bucket, column_name, count(*) AS n_rows,
       avg(is_missing::INTEGER) AS missing_share
FROM $missing_cells WHERE table_name <> 'gazetteer' GROUP BY ALL
