WITH lk AS (SELECT string_split(line, '.')[1] AS class_code, string_split(line, '.')[2] AS class_name FROM class_lookup_lines)
SELECT class_code, class_name FROM lk
