WITH r AS (SELECT line_no, string_split(line, ',') AS p FROM registry_lines), f AS (SELECT line_no, p[3] AS owner, p[5] AS street, p[6] AS city, p[13] AS class_code, p[18] AS lat_raw, p[19] AS lon_raw, len(p) AS n_fields FROM r), c AS (SELECT *, trim(split_part(lat_raw, '"', 1)) AS lat_t, trim(split_part(lon_raw, '"', 1)) AS lon_t FROM f), g AS (SELECT line_no, owner, class_code, CAST(lat_t AS DOUBLE) AS lat, CAST(lon_t AS DOUBLE) AS lon FROM c WHERE n_fields >= 19 AND contains(city, 'San Francisco') AND regexp_full_match(lat_t, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(lon_t, '-?[0-9]+(\.[0-9]+)?')),
m AS (SELECT lat, lon, 6370997.0 * (radians(lon) - radians(-122.7)) AS x,
             6370997.0 * (1.25 * ln(tan(pi() / 4 + 0.4 * radians(lat))) - 1.25 * ln(tan(pi() / 4 + 0.4 * radians(37.0)))) AS y
      FROM g WHERE lat BETWEEN 37.0 AND 37.9 AND lon BETWEEN -122.7 AND -122.1),
t AS (SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(x / (131072 / 2 ** zoom)) AS INTEGER) AS tile_x, CAST(floor(y / (131072 / 2 ** zoom)) AS INTEGER) AS tile_y, lat, lon
      FROM m CROSS JOIN range(11) AS z(zoom))
SELECT zoom, tile_x, tile_y, count(*) AS n_businesses, avg(lat) AS lat, avg(lon) AS lon FROM t GROUP BY zoom, tile_x, tile_y
