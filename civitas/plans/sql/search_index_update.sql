WITH d AS (SELECT line_no, string_split(line, chr(9))[1] AS doc_id, string_split(line, chr(9))[3] AS text FROM corpus_lines
           WHERE string_split(line, chr(9))[1] NOT IN (SELECT doc_id FROM doc_removals WHERE doc_id IS NOT NULL)),
k AS (SELECT term_id, lower(keyword) AS w FROM search_terms WHERE keyword IS NOT NULL),
t AS (SELECT k.term_id, d.line_no, d.doc_id, len(list_filter(string_split(lower(d.text), ' '), lambda x: x = k.w)) AS tf FROM d CROSS JOIN k),
h AS (SELECT *, count(*) OVER (PARTITION BY term_id) AS df FROM t WHERE tf > 0),
s AS (SELECT CAST(term_id AS BIGINT) AS term_id, line_no, doc_id, tf * ln(((SELECT count(*) FROM d) + 1.0) / (df + 1.0)) AS score FROM h)
SELECT * FROM s WHERE score > 0
