WITH r AS (SELECT line_no, string_split(line, ',') AS p FROM registry_lines), f AS (SELECT line_no, p[6] AS city, p[18] AS lat_raw, p[19] AS lon_raw, len(p) AS n_fields FROM r), c AS (SELECT *, trim(split_part(lat_raw, '"', 1)) AS lat_t, trim(split_part(lon_raw, '"', 1)) AS lon_t FROM f), g AS (SELECT line_no, CAST(lat_t AS DOUBLE) AS lat, CAST(lon_t AS DOUBLE) AS lon FROM c WHERE n_fields >= 19 AND contains(city, 'San Francisco') AND regexp_full_match(lat_t, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(lon_t, '-?[0-9]+(\.[0-9]+)?')),
m AS (SELECT DISTINCT model_id, cluster_id, lat, lon FROM center_models),
mk AS (SELECT model_id, count(*) AS k FROM m GROUP BY model_id),
d AS (SELECT g.line_no, m.model_id, sqrt((g.lat - m.lat) * (g.lat - m.lat) + (g.lon - m.lon) * (g.lon - m.lon)) AS dist FROM g CROSS JOIN m),
p AS (SELECT line_no, model_id, list_sort(list(dist)) AS ds FROM d GROUP BY line_no, model_id),
s AS (SELECT model_id, CASE WHEN len(ds) < 2 THEN NULL WHEN ds[2] > 0 THEN (ds[2] - ds[1]) / ds[2] ELSE 0.0 END AS s FROM p),
agg AS (SELECT model_id, count(*) AS n_points, avg(s) AS mean_silhouette FROM s GROUP BY model_id)
SELECT CAST(mk.model_id AS INTEGER) AS model_id, CAST(mk.k AS INTEGER) AS k, CAST(coalesce(agg.n_points, 0) AS BIGINT) AS n_points, agg.mean_silhouette FROM mk LEFT JOIN agg ON mk.model_id = agg.model_id
