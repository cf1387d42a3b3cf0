WITH r AS (SELECT line_no, string_split(line, ',') AS p FROM registry_lines), f AS (SELECT line_no, p[3] AS owner, p[5] AS street, p[6] AS city, p[13] AS class_code, p[18] AS lat_raw, p[19] AS lon_raw, len(p) AS n_fields FROM r)
SELECT class_code, CAST(count(*) AS BIGINT) AS n_businesses FROM f
WHERE contains(city, 'San Francisco') AND ((class_code >= '1' AND class_code <= '16') OR (class_code >= '2' AND class_code <= '9'))
GROUP BY class_code
