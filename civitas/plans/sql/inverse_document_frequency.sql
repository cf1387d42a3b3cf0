WITH d AS (SELECT line_no, string_split(line, chr(9))[1] AS doc_id, string_split(line, chr(9))[3] AS text FROM corpus_lines),
tok AS (SELECT DISTINCT line_no, unnest(string_split(lower(text), ' ')) AS term FROM d WHERE text IS NOT NULL),
n AS (SELECT count(*) AS n FROM corpus_lines)
SELECT term, CAST(count(*) AS BIGINT) AS doc_freq, ln((any_value(n.n) + 1.0) / (count(*) + 1.0)) AS idf
FROM tok CROSS JOIN n GROUP BY term
