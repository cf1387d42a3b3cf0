WITH r AS (SELECT line_no, line, string_split(line, ',') AS p FROM registry_lines),
c AS (SELECT line_no, line, len(p) AS n, p[6] AS city, p[13] AS code,
             trim(split_part(p[18], '"', 1)) AS lat_t, trim(split_part(p[19], '"', 1)) AS lon_t FROM r),
x AS (SELECT line_no, line, CASE
        WHEN n < 19 THEN 'short'
        WHEN NOT contains(city, 'San Francisco') THEN 'not_in_city'
        WHEN NOT regexp_full_match(lat_t, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_latitude'
        WHEN NOT regexp_full_match(lon_t, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_longitude'
        WHEN NOT regexp_full_match(code, '[0-9]+') THEN 'bad_class_code' END AS reason FROM c)
SELECT line_no, reason, line FROM x WHERE reason IS NOT NULL
