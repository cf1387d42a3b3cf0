WITH d AS (SELECT line_no, string_split(line, chr(9))[1] AS doc_id, string_split(line, chr(9))[3] AS text FROM corpus_lines)
SELECT line_no, CAST(pos - 1 AS INTEGER) AS pos, term
FROM (SELECT line_no, unnest(string_split(lower(text), ' ')) AS term, unnest(range(1, len(string_split(lower(text), ' ')) + 1)) AS pos FROM d WHERE text IS NOT NULL)
