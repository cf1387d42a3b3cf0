SELECT line, CAST(count(*) AS BIGINT) AS n_copies, CAST(min(line_no) AS BIGINT) AS first_line_no
FROM registry_lines GROUP BY line HAVING count(*) >= 2
