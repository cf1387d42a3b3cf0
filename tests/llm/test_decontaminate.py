"""Benchmark passages found by the automaton against a search for every window."""

import random

from civitas.llm import decontaminate as module
from civitas.llm.decontaminate import PassageAutomaton, benchmark_matches, decontaminate


def every_window(words, items, window):
    hit, found = set(), set()
    for item, text in items:
        own = text.split()
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return hit, found


def test_automaton_equals_search_for_every_window():
    rng = random.Random(3)
    for _ in range(300):
        letters = "abc"[: rng.randrange(1, 4)]
        items = [(str(i), " ".join(rng.choice(letters) for _ in range(rng.randrange(0, 9)))) for i in range(rng.randrange(1, 6))]
        words = [rng.choice(letters + "z") for _ in range(rng.randrange(0, 40))]
        spans, found = PassageAutomaton(items, 4).match([w.encode() for w in words])
        hit = {i for a, b in spans for i in range(a, b)}
        assert (hit, found) == every_window(words, items, 4), (items, words)
        assert spans == sorted(spans) and all(a[1] < b[0] for a, b in zip(spans, spans[1:], strict=False))


PASSAGE = "one two three four five six seven eight nine ten eleven"


def tables(spark):
    rows = [
        (1, f"Start here. {PASSAGE.upper()}, and then much more text follows on and on until it ends."),
        (2, PASSAGE),
        (3, "one two three four five six seven eight nine, then other words"),
        (4, None),
        (5, ""),
        (6, "a short-item here among enough other words to stay"),
        (7, "?! ..."),
    ]
    docs = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in rows], "doc_id bigint, text string, n_chars bigint, spans string")
    return docs, spark.createDataFrame([("p", PASSAGE), ("s", "Short item"), ("n", None), ("e", "...")], "item_id string, text string")


def test_matches_and_cuts(spark):
    docs, items = tables(spark)
    got = {r.doc_id: (r.n_words, [list(s) for s in r.spans], r["items"]) for r in benchmark_matches(docs, items).collect()}
    assert got[1][1:] == ([[2, 13]], ["p"]) and got[2] == (11, [[0, 11]], ["p"]) and got[3][1:] == ([], [])
    assert got[4] == got[5] == got[7] == (0, [], []) and got[6][1:] == ([[1, 3]], ["s"])
    left = {r.doc_id: r for r in decontaminate(docs, items, length_col="n_chars").collect()}
    assert set(left) == {1, 3, 4, 5, 6, 7}
    assert left[1].text == "Start here.\nand then much more text follows on and on until it ends."
    assert left[1].n_chars == len(left[1].text) and left[4].text is None and left[6].text == "a\nhere among enough other words to stay"
    assert list(left[1].asDict()) == docs.columns


def test_passages_are_cut_where_they_are_found(spark, capsys):
    """One Python step, so that a task needs one worker and texts are sent to it once."""
    decontaminate(*tables(spark)).explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInPandas") == 1 and "EvalPython" not in plan


def test_cuts_of_all_blocks_of_items(spark, monkeypatch):
    docs, items = tables(spark)
    whole = sorted(map(str, decontaminate(docs, items, length_col="n_chars").collect()))
    monkeypatch.setattr(module, "BLOCK_CHARS", 5)
    assert sorted(map(str, decontaminate(docs, items, length_col="n_chars").collect())) == whole


def test_blocks_of_items_add_up(spark, monkeypatch):
    docs, items = tables(spark)
    whole = sorted(map(str, benchmark_matches(docs, items).collect()))
    monkeypatch.setattr(module, "BLOCK_CHARS", 5)
    assert sorted(map(str, benchmark_matches(docs, items).collect())) == whole


def test_blocks_are_fetched_as_they_are_needed(spark, monkeypatch):
    docs, items = tables(spark)
    steps, blocks, save = [], module._blocks, module.materialize

    def fetched(*args):
        for block in blocks(*args):
            steps.append("block")
            yield block

    monkeypatch.setattr(module, "BLOCK_CHARS", 5)
    monkeypatch.setattr(module, "_blocks", fetched)
    monkeypatch.setattr(module, "materialize", lambda rows: steps.append("pass") or save(rows))
    benchmark_matches(docs, items)
    assert steps[:4] == ["block", "block", "pass", "block"]


def test_empty_tables(spark):
    docs, items = tables(spark)
    assert benchmark_matches(docs.limit(0), items).count() == 0
    assert benchmark_matches(docs, items.limit(0)).where("size(spans) > 0").count() == 0
