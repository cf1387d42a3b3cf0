"""Language of each word of a text, from a linear-chain conditional random field.

Every word has a score for each language: the sum of learned weights of its byte pairs and
triples, which reach one byte beyond the word and so hold its beginning and ending, and of its
entry in a learned lexicon.  Learned transitions say how readily one language follows another.
Forward-backward gives the chance of each language at each word, so a text that switches
languages is labelled piece by piece; a document's language is the one with the largest share.

Training maximises the likelihood of a bounded sample of labelled texts whose lines are dealt
into mixed-language sequences.  Sequences of any length are worked on in pieces side by side:
each piece is first reduced to one small matrix, the pieces of a text are then chained, and the
result is exactly that of a single pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.batches import sliced, word_hashes
from civitas.operators.ranking import top_k_per_group

MAX_DOCUMENTS_PER_LANGUAGE = 200
UNDETERMINED = "und"

_SLOTS = 1 << 16
_PIECE_WORDS = 64
_LINES_PER_SEQUENCE = 12
_PASSES = 12
_RATE, _DAMPING = 0.4, 10.0

_LETTER = regex.compile(r"\p{L}")
# Everything but letters becomes a space; bytes beyond ASCII belong to letters.
_TO_LETTERS = bytes(b if b >= 128 or chr(b).islower() else 32 for b in range(256))


@dataclass
class Words:
    """The words of many texts: lexicon slots, and the byte pairs and triples of each."""

    counts: np.ndarray
    lexicon: np.ndarray
    starts: np.ndarray
    pairs: np.ndarray
    triples: np.ndarray


def read_words(texts: list[str]) -> Words:
    coded = [t.lower().encode("utf-8", "replace").translate(_TO_LETTERS) for t in texts]
    hashes, counts = word_hashes(coded)
    data = np.frombuffer(b" " + b" ".join(coded) + b"  ", dtype=np.uint8)
    starts = np.flatnonzero((data[:-1] == 32) & (data[1:] != 32))
    wide = data.astype(np.int32)
    pairs = wide[:-2] << 8 | wide[1:-1]
    triples = (pairs * 40503 ^ wide[2:] * 1299721) & (_SLOTS - 1)
    return Words(counts, (hashes >> np.uint64(48)).astype(np.int64), starts, pairs, triples)


@dataclass
class LanguageModel:
    languages: list[str]
    pairs: np.ndarray
    triples: np.ndarray
    lexicon: np.ndarray
    transitions: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        if not len(words.starts):
            return np.zeros((0, len(self.languages)))
        grams = self.pairs[words.pairs]
        grams += self.triples[words.triples]
        return np.add.reduceat(grams, words.starts) + self.lexicon[words.lexicon]


def forward_backward(scores: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance of each label at each word, and what it is made of.

    ``scores`` has the words of all sequences one after another, ``counts`` their numbers.
    Returns ``(chances, reached, after)``: ``reached`` is the chance of each label given the words
    up to this one, ``after`` the weight of this word and of all that follow.
    """
    n_labels = scores.shape[1]
    weight = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    step = np.exp(transitions)
    pieces = -(-counts // _PIECE_WORDS)
    first = np.cumsum(pieces) - pieces
    sequence = np.repeat(np.arange(len(counts)), pieces)
    at = np.arange(len(sequence)) - first[sequence]
    start = (np.cumsum(counts) - counts)[sequence] + at * _PIECE_WORDS
    length = np.minimum(counts[sequence] - at * _PIECE_WORDS, _PIECE_WORDS)
    order = np.argsort(-length, kind="stable")
    open_at = [order[: np.count_nonzero(length > t)] for t in range(int(length.max(initial=0)))]

    whole = np.tile(np.eye(n_labels), (len(sequence), 1, 1))
    for t, now in enumerate(open_at):
        moved = (whole[now] @ step) * weight[start[now] + t][:, None, :]
        whole[now] = moved / moved.sum(axis=(1, 2), keepdims=True)

    left = np.full((len(sequence), n_labels), 1.0 / n_labels)
    right = np.ones((len(sequence), n_labels))
    by_place = np.argsort(-pieces, kind="stable")
    for k in range(1, int(pieces.max(initial=0))):
        now = first[by_place[: np.count_nonzero(pieces > k)]] + k
        moved = np.einsum("pi,pij->pj", left[now - 1], whole[now - 1])
        left[now] = moved / moved.sum(axis=1, keepdims=True)
    for k in range(int(pieces.max(initial=0)) - 1, 0, -1):
        now = first[by_place[: np.count_nonzero(pieces > k)]] + k
        moved = np.einsum("pij,pj->pi", whole[now], right[now])
        right[now - 1] = moved / moved.sum(axis=1, keepdims=True)

    reached, after, chances = np.empty_like(weight), np.empty_like(weight), np.empty_like(weight)
    for t, now in enumerate(open_at):
        word = start[now] + t
        moved = (left[now] @ step) * weight[word]
        left[now] = reached[word] = moved / moved.sum(axis=1, keepdims=True)
    for t in range(len(open_at) - 1, -1, -1):
        now = open_at[t]
        word = start[now] + t
        chances[word] = reached[word] * right[now]
        after[word] = weight[word] * right[now]
        moved = after[word] @ step.T
        right[now] = moved / moved.sum(axis=1, keepdims=True)
    return chances / chances.sum(axis=1, keepdims=True), reached, after


def fit_words(texts: list[str], languages: list[str]) -> LanguageModel:
    """Train on texts of one known language each."""
    names = sorted(set(languages))
    k = len(names)
    lines = [(line, names.index(lang)) for text, lang in zip(texts, languages, strict=True) for line in text.split("\n")]
    deal = np.random.default_rng(5).permutation(len(lines))
    words = read_words([lines[i][0] for i in deal])
    truth = np.repeat(np.array([lines[i][1] for i in deal]), words.counts)
    counts = np.add.reduceat(words.counts, np.arange(0, len(deal), _LINES_PER_SEQUENCE))
    tables = {name: np.zeros((_SLOTS, k), np.float32) for name in ("pairs", "triples", "lexicon")} | {"transitions": np.zeros((k, k))}
    model = LanguageModel(names, **tables)
    if not len(truth):
        return model
    later = np.ones(len(truth), dtype=bool)  # words with another before them in their sequence
    later[(np.cumsum(counts) - counts)[counts > 0]] = False
    later = np.flatnonzero(later)
    switches = np.zeros((k, k))
    np.add.at(switches, (truth[later - 1], truth[later]), 1.0)
    word_of = np.repeat(np.arange(len(truth)), np.diff(np.append(words.starts, len(words.pairs))))
    known, grams = np.eye(k)[truth], slice(words.starts[0], None)
    # Adaptive gradient ascent; the starting sum damps what was seen a few times only.
    moved = {name: np.full_like(table, _DAMPING) for name, table in tables.items()}
    for _ in range(_PASSES):
        chances, reached, after = forward_backward(model.scores(words), counts, model.transitions)
        miss = known - chances
        joint = reached[later - 1][:, :, None] * np.exp(model.transitions) * after[later][:, None, :]
        gradient = {
            "pairs": _spread(words.pairs[grams], miss, word_of),
            "triples": _spread(words.triples[grams], miss, word_of),
            "lexicon": _spread(words.lexicon, miss),
            "transitions": switches - (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0),
        }
        for name, table in tables.items():
            moved[name] += gradient[name] ** 2
            table += _RATE * gradient[name] / np.sqrt(moved[name])
    return model


def _spread(slots: np.ndarray, values: np.ndarray, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Sums of ``values[rows]`` per slot, one column at a time to keep memory low."""
    return np.stack([np.bincount(slots, column[rows], _SLOTS) for column in values.T], axis=1)


def fit_languages(
    documents: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    max_documents: int = MAX_DOCUMENTS_PER_LANGUAGE,
) -> LanguageModel:
    """Learn from up to ``max_documents`` random documents of each language.

    Rows without a text or a language are left out, and rows repeated with the same id count as one;
    without any row the model knows no language.
    """
    known = documents.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    named = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    chosen = top_k_per_group(named.distinct(), ["lang"], [F.xxhash64("id"), F.col("id")], max_documents)
    sample = known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    rows = sample.groupBy("id", "lang").agg(F.min("text").alias("text")).toPandas().sort_values(["id", "text"])
    return fit_words(rows["text"].tolist(), rows["lang"].tolist())


def label_words(model: LanguageModel, text: str) -> list[tuple[str, float]]:
    """The likeliest language of each word of ``text`` and its chance."""
    words = read_words([text])
    chances, *_ = forward_backward(model.scores(words), words.counts, model.transitions)
    return [(model.languages[i], float(row[i])) for row, i in zip(chances, chances.argmax(axis=1), strict=True)]


def document_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)``: the main language of every whole text and its share of the words.

    A text that is null or has no letter is ``und`` with score 0, and so is every text for a model
    without languages.  Other columns are ignored; an empty table gives no rows.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def work(frame: pd.DataFrame) -> pd.DataFrame:
        own = sent.value
        found = pd.DataFrame({"id": frame["id"], "lang_pred": UNDETERMINED, "score": 0.0})
        lettered = np.flatnonzero([bool(t and _LETTER.search(t)) for t in frame["text"]])
        if len(lettered) and own.languages:
            words = read_words(frame["text"].iloc[lettered].tolist())
            chances, *_ = forward_backward(own.scores(words), words.counts, own.transitions)
            shares = np.add.reduceat(chances, np.cumsum(words.counts) - words.counts) / words.counts[:, None]
            best = shares.argmax(axis=1)
            found.iloc[lettered, 1] = np.array(own.languages, dtype=object)[best]
            found.iloc[lettered, 2] = np.clip(shares[np.arange(len(best)), best], 0.0, 1.0)
        return found

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(sliced(work), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
