WITH d AS (SELECT line_no, string_split(line, chr(9))[1] AS doc_id, string_split(line, chr(9))[3] AS text FROM corpus_lines)
SELECT doc_id, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT text) AS BIGINT) AS n_distinct_texts,
       CAST(min(line_no) AS BIGINT) AS first_line_no FROM d GROUP BY doc_id HAVING count(*) >= 2
