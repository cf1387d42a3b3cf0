WITH r AS (SELECT line_no, string_split(line, ',') AS p FROM registry_lines), f AS (SELECT line_no, p[3] AS owner, p[5] AS street, p[6] AS city, p[13] AS class_code, p[18] AS lat_raw, p[19] AS lon_raw, len(p) AS n_fields FROM r), c AS (SELECT *, trim(split_part(lat_raw, '"', 1)) AS lat_t, trim(split_part(lon_raw, '"', 1)) AS lon_t FROM f), g AS (SELECT line_no, owner, class_code, CAST(lat_t AS DOUBLE) AS lat, CAST(lon_t AS DOUBLE) AS lon FROM c WHERE n_fields >= 19 AND contains(city, 'San Francisco') AND regexp_full_match(lat_t, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(lon_t, '-?[0-9]+(\.[0-9]+)?')), m AS (SELECT DISTINCT cluster_id, lat, lon FROM center_models WHERE model_id = 2), a AS (SELECT line_no, lat, lon, cluster_id, distance FROM (SELECT g.line_no, g.lat, g.lon, m.cluster_id, sqrt((g.lat - m.lat) * (g.lat - m.lat) + (g.lon - m.lon) * (g.lon - m.lon)) AS distance, row_number() OVER (PARTITION BY g.line_no ORDER BY (g.lat - m.lat) * (g.lat - m.lat) + (g.lon - m.lon) * (g.lon - m.lon), m.cluster_id) AS rn FROM g CROSS JOIN m) WHERE rn = 1), o AS (SELECT g.line_no, g.owner, CAST(g.class_code AS BIGINT) AS tax, g.class_code, g.lat, g.lon, a.cluster_id FROM g JOIN a ON g.line_no = a.line_no WHERE regexp_full_match(g.class_code, '[0-9]+')),
lk AS (SELECT string_split(line, '.')[1] AS class_code, string_split(line, '.')[2] AS class_name FROM class_lookup_lines)
SELECT CAST(o.cluster_id AS INTEGER) AS cluster_id, o.class_code, lk.class_name, CAST(count(*) AS BIGINT) AS n_businesses
FROM o JOIN lk ON o.class_code = lk.class_code GROUP BY o.cluster_id, o.class_code, lk.class_name
