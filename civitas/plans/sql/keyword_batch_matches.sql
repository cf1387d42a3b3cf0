WITH d AS (SELECT line_no, string_split(line, chr(9))[1] AS doc_id, string_split(line, chr(9))[3] AS text FROM corpus_lines), kws AS (SELECT term_id, lower(keyword) AS w FROM search_terms WHERE keyword IS NOT NULL), t AS (SELECT kws.term_id, d.line_no, d.doc_id, coalesce(len(list_filter(string_split(lower(d.text), ' '), lambda x: x = kws.w)), 0) AS tf FROM d CROSS JOIN kws), s AS (SELECT term_id, count(*) AS n, count(*) FILTER (WHERE tf > 0) AS df FROM t GROUP BY term_id), sc AS (SELECT t.term_id, t.line_no, t.doc_id, t.tf * ln((s.n + 1.0) / (s.df + 1.0)) AS score FROM t JOIN s ON t.term_id = s.term_id)
SELECT CAST(term_id AS BIGINT) AS term_id, line_no, doc_id, CAST(score AS DOUBLE) AS score FROM sc WHERE score > 0
