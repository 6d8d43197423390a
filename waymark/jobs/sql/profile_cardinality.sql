SELECT table_name, column_name, count(DISTINCT value) AS n_distinct,
       if(n_distinct <= 10, list_sort(list_distinct(list(value))), NULL) AS value_list
FROM $text_cells GROUP BY table_name, column_name
