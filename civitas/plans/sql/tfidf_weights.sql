WITH d AS (SELECT line_no, string_split(line, chr(9))[1] AS doc_id, string_split(line, chr(9))[3] AS text FROM corpus_lines),
tok AS (SELECT line_no, unnest(string_split(lower(text), ' ')) AS term FROM d WHERE text IS NOT NULL),
tf AS (SELECT line_no, term, count(*) AS tf FROM tok GROUP BY line_no, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM corpus_lines)
SELECT tf.line_no, tf.term, tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS tfidf
FROM tf JOIN df ON tf.term = df.term CROSS JOIN n
