SELECT line_no, line FROM corpus_lines c
WHERE NOT EXISTS (SELECT 1 FROM doc_removals r WHERE r.doc_id IS NOT NULL AND r.doc_id = split_part(c.line, chr(9), 1))
