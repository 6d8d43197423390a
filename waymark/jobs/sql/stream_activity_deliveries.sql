SELECT file_name, count(n) AS n_lines, count(*) FILTER (n = 0) AS n_empty,
       count(*) FILTER (n BETWEEN 1 AND 11) AS n_padded, count(*) FILTER (n = 12) AS n_complete,
       count(*) FILTER (n > 12) AS n_quarantined
FROM (SELECT file_name, CASE WHEN line_no = 0 THEN NULL WHEN line_text = '' THEN 0 ELSE len(fields) END AS n
      FROM $delivered_fields)
GROUP BY file_name
