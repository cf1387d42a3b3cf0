WITH r AS (SELECT line_no, string_split(line, ',') AS p FROM registry_lines), c AS (SELECT line_no, p[1] AS location_id, trim(split_part(p[18], '"', 1)) AS lat_t, trim(split_part(p[19], '"', 1)) AS lon_t FROM r WHERE len(p) >= 19 AND contains(p[6], 'San Francisco')),
g AS (SELECT location_id, CAST(lat_t AS DOUBLE) AS lat, CAST(lon_t AS DOUBLE) AS lon FROM c WHERE regexp_full_match(lat_t, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(lon_t, '-?[0-9]+(\.[0-9]+)?') QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY line_no DESC) = 1),
m AS (SELECT DISTINCT cluster_id, lat, lon FROM center_models WHERE model_id = 2),
a AS (SELECT g.location_id, m.cluster_id FROM g CROSS JOIN m QUALIFY row_number() OVER (PARTITION BY g.location_id ORDER BY (g.lat - m.lat) * (g.lat - m.lat) + (g.lon - m.lon) * (g.lon - m.lon), m.cluster_id) = 1),
t AS (SELECT location_id, tax_year, tax_paid FROM tax_filings WHERE location_id IS NOT NULL AND tax_year IS NOT NULL AND tax_paid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY location_id, tax_year ORDER BY filed_at DESC, filing_id DESC) = 1)
SELECT CAST(a.cluster_id AS INTEGER) AS cluster_id, t.tax_year, count(*) AS n_places, CAST(sum(t.tax_paid) AS DECIMAL(22, 2)) AS total_tax, CAST(sum(t.tax_paid) AS DOUBLE) / count(*) AS mean_tax
FROM t JOIN a ON t.location_id = a.location_id GROUP BY a.cluster_id, t.tax_year
