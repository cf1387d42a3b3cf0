"""DuckDB statements that state what each query returns, over the stored tables as views.

Each ``<query>.sql`` file here is an independent statement of one query's result, used by
the tests to check the Spark jobs.  Tables are referenced by their stored names
(registry_lines, class_lookup_lines, corpus_lines, search_terms, doc_removals,
center_models).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
