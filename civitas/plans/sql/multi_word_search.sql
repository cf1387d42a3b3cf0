WITH d AS (SELECT line_no, string_split(line, chr(9))[1] AS doc_id, string_split(line, chr(9))[3] AS text FROM corpus_lines),
tok AS (SELECT line_no, unnest(string_split(lower(text), ' ')) AS term FROM d WHERE text IS NOT NULL),
tf AS (SELECT line_no, term, count(*) AS tf FROM tok WHERE term <> '' GROUP BY line_no, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
idf AS (SELECT term, ln(((SELECT count(*) FROM corpus_lines) + 1.0) / (df + 1.0)) AS idf FROM df),
w AS (SELECT tf.line_no, tf.term, tf.tf * idf.idf AS w FROM tf JOIN idf ON tf.term = idf.term),
len_d AS (SELECT line_no, sqrt(sum(w * w)) AS len FROM w GROUP BY line_no),
qtok AS (SELECT term_id, unnest(string_split(lower(keyword), ' ')) AS term FROM search_terms WHERE keyword IS NOT NULL),
q AS (SELECT x.term_id, x.term, x.tf * idf.idf AS w FROM (SELECT term_id, term, count(*) AS tf FROM qtok WHERE term <> '' GROUP BY term_id, term) x JOIN idf ON x.term = idf.term),
len_q AS (SELECT term_id, sqrt(sum(w * w)) AS len FROM q GROUP BY term_id),
s AS (SELECT q.term_id, w.line_no, sum(w.w * q.w) AS both_w FROM w JOIN q ON w.term = q.term GROUP BY q.term_id, w.line_no),
c AS (SELECT s.term_id, s.line_no, d.doc_id, round(s.both_w / (len_d.len * len_q.len), 6) AS score
      FROM s JOIN len_d ON s.line_no = len_d.line_no JOIN len_q ON s.term_id = len_q.term_id JOIN d ON s.line_no = d.line_no WHERE s.both_w > 0),
k AS (SELECT *, row_number() OVER (PARTITION BY term_id ORDER BY score DESC, doc_id DESC, line_no) AS rank FROM c WHERE score > 0)
SELECT term_id, CAST(rank AS INTEGER) AS rank, line_no, doc_id, score FROM k WHERE rank <= 4
