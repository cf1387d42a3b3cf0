"""Removal of benchmark passages from training text with a suffix automaton.

The normalised words of all benchmark items form one generalised suffix automaton: it knows
every run of words of any item.  A document streams through it word by word while the length
of the longest match that ends at each word is tracked.  Where that length reaches a window
(ten words, or all words of a shorter item) the words of the window are hit.  States carry the
items of the windows that end there, so a hit names its items at once.

Words that no item contains end every match, so only runs of known words that are long enough
for some window enter the automaton.  Items are taken in blocks of bounded size; each block is
one pass over the documents, whatever the number of items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.batches import sliced
from civitas.session import materialize

WINDOW_WORDS = 10
# A document that is hit in more than this share of its words is dropped, not just cut.
MAX_COVERAGE = 0.5
# Characters of benchmark text per automaton (about 60 bytes of memory each).
BLOCK_CHARS = 2_000_000

# Digits, letters and every character beyond ASCII, in UTF-8 with A-Z in lower case.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").lower()


class PassageAutomaton:
    """Suffix automaton over the words of benchmark items given as ``(item_id, text)``."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = []
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in _WORD.findall(lowered(text))]
            if words:
                coded.append((item, words))
                last = 0
                for word in words:
                    last = self._extend(last, word)
        self.shortest = min((min(window, len(words)) for _, words in coded), default=window)
        self.ends = self._window_ends(coded, window)

    def _copy_for(self, state: int, word: int) -> int:
        """The state for ``state`` followed by ``word``, split off if longer runs share it."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        self.next.append(dict(self.next[target]))
        self.link.append(self.link[target])
        self.length.append(self.length[state] + 1)
        copy = self.link[target] = len(self.link) - 1
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:  # an earlier item has this run already
            return self._copy_for(last, word)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        new, state = len(self.link) - 1, last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._copy_for(state, word)
        return new

    def _window_ends(self, coded: list[tuple[str, list[int]]], window: int) -> list[tuple]:
        """For each state, the ``(length, items)`` of all windows that end its runs."""
        own: dict[int, dict[int, set[str]]] = {}
        for item, words in coded:
            size, state = min(window, len(words)), 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if at >= size:
                    own.setdefault(state, {}).setdefault(size, set()).add(item)
        ends: list[tuple] = [()] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            ends[state] = ends[self.link[state]] + tuple((k, frozenset(v)) for k, v in own.get(state, {}).items())
        return ends

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit word ranges ``(first, past last)``, merged and in order, and the items found."""
        codes = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(codes >= 0, prepend=False, append=False))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= self.shortest].tolist():
            state = matched = 0
            for at, word in enumerate(codes[start:end].tolist(), start + 1):
                while word not in self.next[state] and state:
                    state = self.link[state]
                    matched = self.length[state]
                state = self.next[state].get(word, 0)
                matched = matched + 1 if state else 0
                for size, found in self.ends[state]:
                    if matched >= size:
                        items |= found
                        first = at - size
                        while spans and spans[-1][1] >= first:
                            first = min(first, spans.pop()[0])
                        spans.append((first, at))
        return spans, items


_AUTOMATA: dict[tuple, PassageAutomaton] = {}


def _automaton(items: tuple, window: int) -> PassageAutomaton:
    """The automaton of one block of items, built once per Python process."""
    if (items, window) not in _AUTOMATA:
        _AUTOMATA.clear()
        _AUTOMATA[items, window] = PassageAutomaton(list(items), window)
    return _AUTOMATA[items, window]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[tuple]:
    """Blocks of items, fetched as they are asked for: Spark's driver holds about one more at a time."""
    items = benchmark.select(F.col(id_col).cast("string"), text_col)
    parts = (items.agg(F.sum(F.length(text_col))).first()[0] or 0) // BLOCK_CHARS + 1
    block, size = [], 0
    for item, text in items.repartition(parts).toLocalIterator():
        if block and size + len(text or "") > BLOCK_CHARS:
            yield tuple(block)
            block, size = [], 0
        block.append((str(item), text or ""))
        size += len(text or "")
    yield tuple(block)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            first, end = out[-1][0], max(end, out.pop()[1])
        out.append((first, end))
    return out


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = WINDOW_WORDS,
    cut_text: bool = False,
) -> DataFrame:
    """Where each document repeats benchmark passages.

    Returns one row per input row: the id, ``n_words``, ``spans`` (hit word ranges, first word
    and one past the last, merged) and ``items`` (ids, as text, of the items with a window in
    the document); with ``cut_text`` also ``text`` without those ranges.  A null text has no words.  An item without
    words matches nothing, one shorter than the window matches as a whole.  Other columns are
    ignored; empty tables give no rows or no hits.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.selectExpr("*", "0L AS n_words", "CAST(array() AS array<array<int>>) AS spans", "CAST(array() AS array<string>) AS items")
    blocks = _blocks(benchmark, item_col, "text")
    block = next(blocks)
    while block is not None:
        sent = documents.sparkSession.sparkContext.broadcast(block)
        block = next(blocks, None)
        last = block is None

        def work(frame: pd.DataFrame, sent=sent, last=last) -> pd.DataFrame:
            automaton, n_words, spans, items = _automaton(sent.value, window), [], [], []
            for text, old_spans, old_items in zip(frame["text"], frame["spans"], frame["items"], strict=True):
                words = _WORD.findall(lowered(text))
                hit, found = automaton.match(words)
                n_words.append(len(words))
                spans.append(_merged([*map(tuple, old_spans), *hit]) if len(old_spans) else hit)
                items.append(sorted(found.union(old_items)))
            texts = frame["text"]
            if last:
                texts = [without_spans(t, s) if s else t for t, s in zip(texts, spans, strict=True)] if cut_text else None
            return pd.DataFrame({"id": frame["id"], "text": texts, "n_words": n_words, "spans": spans, "items": items})

        rows = rows.mapInPandas(sliced(work), f"id {kind}, text string, n_words bigint, spans array<array<int>>, items array<string>")
        if not last:
            rows = materialize(rows)
            sent.destroy()
    found = rows.withColumnRenamed("id", id_col)
    return found if cut_text else found.drop("text")


def without_spans(text: str, spans: list) -> str:
    """``text`` without the given word ranges; a line break marks each cut."""
    data = text.encode("utf-8", "replace")
    places = [m.span() for m in _WORD.finditer(data.lower())]
    kept, at = [], 0
    for first, end in spans:
        kept.append(data[at : places[first][0]].rstrip())
        at = places[end - 1][1]
    kept.append(data[at:].lstrip(b" \t\r\n.,;:!?"))
    return b"\n".join(k for k in kept if k).decode("utf-8")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    max_coverage: float = MAX_COVERAGE,
    length_col: str | None = None,
) -> DataFrame:
    """The rows of ``documents`` that stay, with all their columns, without benchmark passages.

    Hit spans are cut out of the text, with a line break in their place; ``length_col``, if
    given, then gets the new number of characters.  A document with more than ``max_coverage``
    of its words hit goes as a whole.  Clean, empty and null texts stay as they are.
    """
    others = [F.col(c) for c in documents.columns if c != text_col]
    rows = documents.select(F.struct(*others).alias("row"), F.col(text_col).alias("text"))
    found = benchmark_matches(rows, benchmark, "row", "text", window=window, cut_text=True)
    hit_words = F.aggregate("spans", F.lit(0), lambda n, s: n + s[1] - s[0])
    stays = found.where((F.col("n_words") == 0) | (hit_words <= max_coverage * F.col("n_words")))
    changed = {text_col: F.col("text")}
    if length_col:
        changed[length_col] = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("row")[length_col]).cast(documents.schema[length_col].dataType)
    return stays.select(*((changed[c] if c in changed else F.col("row")[c]).alias(c) for c in documents.columns))
