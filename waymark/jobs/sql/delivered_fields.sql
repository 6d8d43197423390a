SELECT *, [nullif(if(regexp_full_match(field, '(?s)".*"'), replace(field[2:-2], '""', '"'), field), '')
           FOR field IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
FROM activity_lines
