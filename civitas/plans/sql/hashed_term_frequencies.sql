WITH d AS (SELECT line_no, string_split(line, chr(9))[1] AS doc_id, string_split(line, chr(9))[3] AS text FROM corpus_lines),
tok AS (SELECT line_no, unnest(string_split(lower(text), ' ')) AS term FROM d WHERE text IS NOT NULL)
SELECT line_no, CAST('0x' || substr(md5(term), 1, 8) AS BIGINT) % 100000 AS bucket, CAST(count(*) AS BIGINT) AS tf
FROM tok GROUP BY line_no, bucket
