WITH d AS (SELECT line_no, string_split(line, chr(9))[1] AS doc_id, string_split(line, chr(9))[3] AS text FROM corpus_lines), kw AS (SELECT lower(keyword) AS w FROM search_terms WHERE keyword IS NOT NULL ORDER BY term_id LIMIT 1), t AS (SELECT d.line_no, d.doc_id, coalesce(len(list_filter(string_split(lower(d.text), ' '), lambda x: x = kw.w)), 0) AS tf FROM d CROSS JOIN kw), s AS (SELECT count(*) AS n, count(*) FILTER (WHERE tf > 0) AS df FROM t), sc AS (SELECT t.line_no, t.doc_id, t.tf * ln((s.n + 1.0) / (s.df + 1.0)) AS score FROM t CROSS JOIN s)
SELECT doc_id, CAST(score AS DOUBLE) AS score FROM sc ORDER BY score DESC, doc_id DESC, line_no LIMIT 1
