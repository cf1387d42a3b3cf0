WITH d AS (SELECT line_no, string_split(line, chr(9))[1] AS doc_id, string_split(line, chr(9))[3] AS text FROM corpus_lines),
tok AS (SELECT DISTINCT line_no, unnest(string_split(lower(text), ' ')) AS term FROM d WHERE text IS NOT NULL),
df AS (SELECT term, CAST(count(*) AS BIGINT) AS doc_freq FROM tok GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY doc_freq DESC, term) AS INTEGER) AS rank, term, doc_freq
FROM df ORDER BY doc_freq DESC, term LIMIT 100
