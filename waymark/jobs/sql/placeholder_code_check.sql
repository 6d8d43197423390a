SELECT file_name, count(*) AS n_rows, count(DISTINCT coalesce(code_insee, '00000')) AS n_codes,
       n_codes = 1 AND min(coalesce(code_insee, '00000')) IN ('00000', 'nan') AS drop_code
FROM $extract_activities JOIN activity_lines USING (line_id)
GROUP BY file_name
