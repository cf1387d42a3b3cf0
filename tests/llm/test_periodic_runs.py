"""Runs of repeated words against a search at every period and start; all texts are made up."""

import hashlib
import random

from civitas.llm.jobs import run_digests
from civitas.llm.periodic_runs import collapse_runs


def all_runs(words):
    """Every run, by trying each period over the whole text."""
    n, ends = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            first = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - first + q
            if length >= max(6, 4 * q):
                ends.setdefault((first, length), q)  # the smallest period comes first
            i += 1
    return sorted((start, q, length) for (start, length), q in ends.items())


def collapsed(words, runs):
    gone = {i for start, q, length in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def sample_texts():
    rng = random.Random(13)
    texts = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "a b " * 4, "A a " * 9, "same " * 5000]
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = [rng.choice("abcd") for _ in range(rng.choice((1, 2, 3, 5, 8, 17, 40, 90)))]
            words += part * rng.choice((1, 1, 3, 4, 5, 9)) + part[: rng.randrange(len(part) + 1)]
        texts.append(rng.choice((" ", "\n", "  ")).join(words))
    return texts


def test_equals_search_at_every_period(spark):
    texts = sample_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, row int, runs string")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        want = all_runs(words)
        assert got[i].n_words == len(words)
        assert [(r.start, r.period, r.length) for r in got[i].runs] == want, text
        assert got[i].text == collapsed(words, want)
        row = digests[i]
        best = min(want, key=lambda r: (-r[2], r[0], r[1]), default=None)
        assert (row.start, row.period, row.length) == (best or (None,) * 3)
        assert row.exponent_milli == (best and 1000 * best[2] // best[1]) and row.n_runs == len(want)
        lines = "".join(f"{start},{length},{q}\n" for start, q, length in want)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(got[i].text.encode()).hexdigest()


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x y " * 5), (1, "x y " * 5), (None, "x y " * 5), (None, "z")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, len(r.runs), r.text) for r in collapse_runs(docs).collect()) == [(0, 0, "z"), (0, 1, "x y"), (1, 1, "x y"), (1, 1, "x y")]
    assert collapse_runs(docs.limit(0)).count() == 0
