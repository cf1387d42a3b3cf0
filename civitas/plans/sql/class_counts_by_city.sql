WITH r AS (SELECT line_no, string_split(line, ',') AS p FROM registry_lines), f AS (SELECT p[6] AS city, p[13] AS class_code FROM r), lk AS (SELECT DISTINCT string_split(line, '.')[1] AS class_code, string_split(line, '.')[2] AS class_name FROM class_lookup_lines),
c AS (SELECT city, class_code, CAST(count(*) AS BIGINT) AS n_businesses FROM f
      WHERE city IS NOT NULL AND ((class_code >= '1' AND class_code <= '16') OR (class_code >= '2' AND class_code <= '9')) GROUP BY city, class_code)
SELECT c.city, c.class_code, lk.class_name, c.n_businesses FROM c JOIN lk ON c.class_code = lk.class_code
