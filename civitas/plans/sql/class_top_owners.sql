WITH r AS (SELECT line_no, string_split(line, ',') AS p FROM registry_lines), f AS (SELECT line_no, p[3] AS owner, p[5] AS street, p[6] AS city, p[13] AS class_code, p[18] AS lat_raw, p[19] AS lon_raw, len(p) AS n_fields FROM r), lk AS (SELECT string_split(line, '.')[1] AS class_code, string_split(line, '.')[2] AS class_name FROM class_lookup_lines),
o AS (SELECT f.class_code, lk.class_name, f.owner, CAST(count(*) AS BIGINT) AS n_businesses
      FROM f JOIN lk ON f.class_code = lk.class_code
      WHERE contains(f.city, 'San Francisco') AND ((f.class_code >= '1' AND f.class_code <= '16') OR (f.class_code >= '2' AND f.class_code <= '9'))
      GROUP BY f.class_code, lk.class_name, f.owner)
SELECT class_code, class_name, owner, n_businesses FROM o
WHERE n_businesses = (SELECT max(n_businesses) FROM o o2 WHERE o2.class_code = o.class_code)
