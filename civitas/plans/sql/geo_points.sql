WITH r AS (SELECT line_no, string_split(line, ',') AS p FROM registry_lines), f AS (SELECT line_no, p[3] AS owner, p[5] AS street, p[6] AS city, p[13] AS class_code, p[18] AS lat_raw, p[19] AS lon_raw, len(p) AS n_fields FROM r), c AS (SELECT *, trim(split_part(lat_raw, '"', 1)) AS lat_t, trim(split_part(lon_raw, '"', 1)) AS lon_t FROM f), g AS (SELECT line_no, owner, class_code, CAST(lat_t AS DOUBLE) AS lat, CAST(lon_t AS DOUBLE) AS lon FROM c WHERE n_fields >= 19 AND contains(city, 'San Francisco') AND regexp_full_match(lat_t, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(lon_t, '-?[0-9]+(\.[0-9]+)?'))
SELECT line_no, lat, lon FROM g
