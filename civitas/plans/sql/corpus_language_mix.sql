WITH w AS (SELECT doc_id, unnest(words) AS w, generate_subscripts(words, 1) AS i FROM word_labels),
l AS (SELECT doc_id, i, lower(w.lang) AS lang FROM w WHERE w.lang <> ''),
s AS (SELECT doc_id, lang, lag(lang) OVER (PARTITION BY doc_id ORDER BY i) AS before FROM l),
d AS (SELECT doc_id, count(*) AS n, count(*) FILTER (WHERE before <> lang) AS n_switches FROM s GROUP BY doc_id HAVING count(DISTINCT lang) > 1)
SELECT s.doc_id, s.lang, count(*) AS n_words, count(*) / any_value(d.n) AS share, any_value(d.n_switches) AS n_switches FROM s JOIN d ON d.doc_id = s.doc_id GROUP BY s.doc_id, s.lang
