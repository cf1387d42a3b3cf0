WITH r AS (SELECT line_no, string_split(line, ',') AS p FROM registry_lines), f AS (SELECT line_no, p[3] AS owner, p[5] AS street, p[6] AS city, p[13] AS class_code, p[18] AS lat_raw, p[19] AS lon_raw, len(p) AS n_fields FROM r)
SELECT city, CAST(count(*) AS BIGINT) AS n_lines, contains(city, 'San Francisco') AS in_city
FROM f WHERE n_fields >= 6 GROUP BY city
