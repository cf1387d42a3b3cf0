"""Ranked keyword search over whole documents with bit-sliced Bloom signatures.

A document scores by the rarity of the query terms it holds, by how often it holds them and by its
length.  One pass counts documents, terms and the documents of each query term.  A second one
searches, with a bounded number of documents at a time:

1. **Sign.** Every term of a document sets two bits of its signature, and two more where it occurs
   twice or four times.  Signatures are stored by bit: a slice tells which documents have it set.
   Short and long documents have signatures of their own width, so none fills up.
2. **Bound.** The slices of a query term, combined, mark all documents that hold it and a few that
   do not.  Weighted and added up over the query they bound every document's score from above.
3. **Rescore.** Documents are scored exactly, best bound first, until no bound reaches the worst of
   the best scores so far.  A document is left out only if it provably scores lower.

Each task returns its best documents for each query; the best of those are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.batches import mix, text_slices, word_hashes
from civitas.operators.ranking import top_k_per_group

# ASCII signs that are neither digits nor letters; bytes beyond ASCII belong to terms.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())

# Characters of query text that one pass over the documents answers.
BLOCK_CHARS = 200_000
# Occurrences from which a term is signed once more.
LEVELS = (1, 2, 4)
BITS_PER_TERM = 16
# Documents rescored at once before the bar is raised.
RESCORED = 16

_SALT = np.uint64(0x9E3779B97F4A7C15)
NO_ID = (1 << 63) - 1


def term_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, with A-Z in lower case, and the number of terms per text."""
    return word_hashes([(t or "").encode("utf-8", "replace").lower() for t in texts], SEPARATORS)


@dataclass
class Queries:
    """Queries as places in a sorted vocabulary, with the weight of each of its terms."""

    terms: list[np.ndarray]
    vocabulary: np.ndarray
    weights: np.ndarray
    n_documents: int
    n_terms: int


def gains(tf: np.ndarray | int, damping: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences of a term count for in documents of the given damping."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * damping)


class Signed:
    """Some documents with their signatures."""

    def __init__(self, texts: list[str | None], queries: Queries):
        hashes, counts = term_hashes(texts)
        owner = np.repeat(np.arange(len(texts)), counts)
        self.pairs, first, self.tf = np.unique(self._pair(hashes, owner), return_index=True, return_counts=True)
        self.queries = queries
        self.damping = 10 + 90 * counts * queries.n_documents // max(queries.n_terms, 1)
        term, doc = hashes[first], owner[first]
        distinct, most = np.bincount(doc, minlength=len(texts)), np.zeros(len(texts), np.int64)
        np.maximum.at(most, doc, self.tf)
        width = np.ceil(np.log2(np.maximum(distinct, 4)) / 2).astype(np.int64)  # classes of a factor of four
        self.groups = []
        for w in np.unique(width[distinct > 0]).tolist():
            own = np.flatnonzero((width == w) & (distinct > 0))
            place = np.full(len(texts), -1)
            place[own] = np.arange(len(own))
            here = place[doc] >= 0
            held = self._holders(term[here], place[doc[here]], self.tf[here], BITS_PER_TERM * 4**w, len(own))
            steps = [gains(tf, self.damping[own]) for tf in (1, 3, np.maximum(most[own], 3))]
            self.groups.append((own, held, np.diff(steps, axis=0, prepend=0)))

    @staticmethod
    def _pair(term: np.ndarray, doc: np.ndarray) -> np.ndarray:
        return mix(term + doc.astype(np.uint64) * _SALT)

    def _holders(self, term: np.ndarray, doc: np.ndarray, tf: np.ndarray, bits: int, n: int) -> list[np.ndarray]:
        """For each level, the documents that may hold each word of the vocabulary so often."""
        signed = np.zeros((bits, n), dtype=bool)

        def places(terms: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
            mixed = mix(terms ^ np.uint64(level))
            return (mixed % np.uint64(bits)).astype(np.int64), (mixed >> np.uint64(40)).astype(np.int64) % bits

        for level in LEVELS:
            often = tf >= level
            for at in places(term[often], level):
                signed[at, doc[often]] = True
        slices = np.packbits(signed, axis=1)
        held = []
        for level in LEVELS:
            a, b = places(self.queries.vocabulary, level)
            held.append(np.unpackbits(slices[a] & slices[b], axis=1, count=n))
        return held

    def scores(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Exact scores of some documents for a query."""
        wanted = self._pair(self.queries.vocabulary[terms][:, None], docs[None, :])
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        tf = np.where(self.pairs[at] == wanted, self.tf[at], 0)
        return self.queries.weights[terms] @ gains(tf, self.damping[docs][None, :])

    def search(self, terms: np.ndarray, bar: Bar) -> None:
        """Offer ``bar`` every document that its bound does not rule out."""
        for own, held, steps in self.groups:
            # Sums stay far below 2**53, so doubles hold them exactly.
            sums = [self.queries.weights[terms].astype(np.float64) @ level[terms] for level in held]
            bound = sum(s * step for s, step in zip(sums, steps, strict=True))
            open_docs = np.flatnonzero((bound > 0) & (bound >= bar.least))
            open_docs = open_docs[np.argsort(-bound[open_docs], kind="stable")]
            at, size = 0, RESCORED
            while at < len(open_docs) and bound[open_docs[at]] >= bar.least:
                docs = own[open_docs[at : at + size]]
                bar.offer(self.scores(docs, terms), docs)
                at, size = at + size, size * 2


class Bar:
    """The best documents of a query so far; equal scores go by id."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.best: list[tuple[int, int]] = []
        self.ids = np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            found = zip((-scores[good]).tolist(), self.ids[docs[good]].tolist(), strict=True)
            self.best = sorted([*self.best, *found])[: self.k]
            if len(self.best) == self.k:
                self.least = max(1, -self.best[-1][0])


def _counted(documents: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all of them, and the documents of each word of the vocabulary."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n_documents, n_terms, holding = 0, 0, np.zeros(len(vocabulary), np.int64)
        for frame in frames:
            for rows in text_slices(frame):
                hashes, counts = term_hashes(rows["text"].tolist())
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                pairs = np.unique(np.repeat(np.arange(len(counts)), counts)[known] * len(vocabulary) + at[known])
                holding += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
                n_documents, n_terms = n_documents + np.count_nonzero(counts), n_terms + counts.sum()
        place = np.flatnonzero(holding)
        yield pd.DataFrame({"place": [-2, -1, *place], "n": [n_documents, n_terms, *holding[place]]})

    found = documents.select("text").mapInPandas(count, "place int, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    sums = {r["place"]: r["n"] for r in found.collect()}  # a row per query term
    return sums.pop(-2, 0), sums.pop(-1, 0), np.array([sums.get(i, 0) for i in range(len(vocabulary))], np.int64)


def _blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Queries by the block; Spark's driver holds about one at a time."""
    parts = (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    block, size = [], 0
    for row in queries.repartition(parts).toLocalIterator():
        if size + len(row["text"]) > BLOCK_CHARS and block:
            yield block
            block, size = [], 0
        block.append((row["id"], row["text"]))
        size += len(row["text"])
    if block:
        yield block


def _answers(documents: DataFrame, block: list[tuple], k: int) -> DataFrame:
    """``(query, id, score)``: each task's best documents for the queries of a block, by their place in it."""
    hashes, counts = term_hashes([text for _, text in block])
    own = [np.unique(h) for h in np.split(hashes, np.cumsum(counts)[:-1])]
    vocabulary = np.unique(hashes)
    n_documents, n_terms, holding = _counted(documents, vocabulary) if len(vocabulary) else (0, 0, hashes)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    queries = Queries([np.searchsorted(vocabulary, h) for h in own], vocabulary, weights, n_documents, n_terms)
    sent = documents.sparkSession.sparkContext.broadcast(queries)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = [(i, terms, Bar(k)) for i, terms in enumerate(sent.value.terms) if len(terms)]
        for frame in frames:
            for rows in text_slices(frame):
                signed, ids = Signed(rows["text"].tolist(), sent.value), rows["id"].to_numpy()
                for _, terms, bar in asked:
                    bar.ids = ids
                    signed.search(terms, bar)
        found = [(i, doc, -score) for i, _, bar in asked for score, doc in bar.best]
        yield pd.DataFrame(found, columns=["query", "id", "score"])

    return documents.mapInPandas(search, "query int, id bigint, score bigint")


def ranked_search(
    documents: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``k`` best documents for every row of ``queries``: its id, ``rank`` from 1, the document's id and ``score``.

    Terms are runs of digits, letters and signs beyond ASCII; only A-Z lose their case, and repeated
    terms of a query count once.  Equal scores go by ascending document id, null ids last.  Texts that
    are null or without a term match nothing, nor does a term that all documents hold.  A repeated row
    is a document or query of its own; other columns are ignored; empty tables give no rows.
    """
    spark = documents.sparkSession
    docs = documents.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id).alias("id"), F.coalesce(F.col(query_text), F.lit("")).alias("text"))
    kind = asked.schema["id"].dataType.simpleString()
    results = [spark.createDataFrame([], f"`{query_id}` {kind}, rank int, `{id_col}` bigint, score bigint")]
    for block in _blocks(asked):
        best = top_k_per_group(_answers(docs, block, k), ["query"], [F.col("score").desc(), F.col("id")], k, rank_col="rank")
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], f"query int, name {kind}")
        named = best.join(F.broadcast(names), "query")
        results.append(named.select("name", F.col("rank").cast("int"), F.nullif("id", F.lit(NO_ID)), "score"))
    return reduce(DataFrame.union, results)
