WITH r AS (SELECT line_no, string_split(line, ',') AS p FROM registry_lines),
b AS (SELECT p[3] AS owner, line_no, line_no % 3 + 1 AS load FROM r WHERE contains(p[6], 'San Francisco')),
o AS (SELECT owner, min(load) AS first_load, count(*) AS n_businesses FROM b GROUP BY owner),
f AS (SELECT o.owner, o.first_load, o.n_businesses, min(b.line_no) AS first_line FROM o JOIN b ON b.owner = o.owner AND b.load = o.first_load GROUP BY ALL)
SELECT owner, row_number() OVER (ORDER BY first_load, first_line) AS owner_id, CAST(first_load AS INTEGER) AS first_load, n_businesses FROM f
