"""Toxicity scores from gradient-boosted trees over a few dense text features.

Training takes a bounded random sample of toxic and one of other labelled documents, so it sees
enough toxic ones however rare they are.  It first learns a lexicon:
words, and stems that start longer words, that occur in toxic texts far more often than in
others.  Each text then becomes a dozen numbers: density and strength of lexicon hits, second
person near a hit, capitals, punctuation, disguised spellings.  Spark's gradient-boosted trees
learn from these, and isotonic regression on documents the trees have not seen turns their
output into probabilities, with both kinds weighted by their true shares.  Scoring passes each whole text once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log1p

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.session import materialize, saved_copy

# Labelled documents of each kind to learn from, at most; a random sample is taken of more.
MAX_TRAINING_DOCUMENTS = 12_000
THRESHOLD = 0.3

# A lexicon entry occurs in so many toxic documents at least, and in so many times the share
# of the others.
MIN_DOCUMENTS = 4
MIN_RATIO = 8.0
STEM_LETTERS = range(4, 10)
REMEMBERED_WORDS = 200_000
# Sampled documents whose words one task counts at a time.
TASK_DOCUMENTS = 1_000
# Entries that a task counts before it hands their counts on.
COUNTED_ENTRIES = 100_000

SECOND_PERSON = frozenset("you your yours yourself ur u du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tuyo usted vosotros".split())
NEAR_WORDS = 4

FEATURES = ("hit_share", "hits", "strongest", "distinct_hits", "near_you", "you_share", "capitals", "marks", "shouts", "disguised", "words")

_LETTERS = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[a-z]+[0-9@$!*]+[a-z]+")
_UNMASK = str.maketrans("0134578@$!", "oieastbasi")


def entries_of(word: str) -> Iterator[str]:
    """The lexicon entries that can match a word: itself, and the stems it goes beyond."""
    yield word
    for n in STEM_LETTERS:
        if n >= len(word):
            break
        yield word[:n] + "~"


def entry_counts(texts: DataFrame, among: Broadcast | None = None) -> DataFrame:
    """``(entry, n)``: in how many of ``texts`` each lexicon entry occurs, and under ``""`` their number.

    Only entries in the set ``among`` are counted, if it is given.  Each task adds up its own texts
    and hands its counts on whenever they have become many, so its memory stays small.
    """

    most = COUNTED_ENTRIES

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for frame in frames:
            for text in frame["text"]:
                own = {e for word in set(_LETTERS.findall((text or "").lower())) for e in entries_of(word)}
                found.update(own & among.value if among else own)
                found[""] += 1
                if len(found) > most:
                    yield pd.DataFrame({"entry": list(found), "n": list(found.values())})
                    found.clear()
        if found:
            yield pd.DataFrame({"entry": list(found), "n": list(found.values())})

    return texts.select("text").mapInPandas(count, "entry string, n bigint").groupBy("entry").agg(F.sum("n").alias("n"))


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Entries that mark toxic texts, with the log of how much more often they occur there.

    Texts of the bounded ``sample`` count once, however many copies it has.
    """
    parts = sample.count() // TASK_DOCUMENTS + 1
    texts = saved_copy(sample.groupBy("text").agg(F.max("label").alias("label")).repartition(parts, F.xxhash64("text")), "toxicity", "texts")
    rows = entry_counts(texts.where("label = 1")).where((F.col("n") >= MIN_DOCUMENTS) | (F.col("entry") == "")).collect()
    marked = {r.entry: r.n for r in rows}
    n_marked = marked.pop("", 0)
    # Only what toxic texts share is counted in the others, which is little.
    shared = sample.sparkSession.sparkContext.broadcast(frozenset(marked))
    others = {r.entry: r.n for r in entry_counts(texts.where("label = 0"), shared).collect()}
    n_others = others.pop("", 0)
    ratios = {e: (n / (n_marked + 1)) / ((others.get(e, 0) + 0.5) / (n_others + 1)) for e, n in marked.items()}
    return {e: log(ratio) for e, ratio in ratios.items() if ratio >= MIN_RATIO}


class Weights(dict):
    """Lexicon weight of each word met so far, 0 for words without an entry."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        weight = max(self.lexicon.get(e, 0.0) for e in entries_of(word))
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = weight
        return weight


def features(text: str | None, weights: Weights) -> list[float]:
    """The values named in ``FEATURES``; all zero for a text that is null or empty."""
    if not text:
        return [0.0] * len(FEATURES)
    low = text.lower()
    words = _LETTERS.findall(low)
    disguised = _DISGUISED.findall(low)
    found = np.fromiter(map(weights.__getitem__, words), np.float64, len(words))
    at = np.flatnonzero(found)
    unmasked = [w for w in (x.translate(_UNMASK) for x in disguised) if w.isalpha() and weights[w]]
    strength = [*found[at], *(weights[w] for w in unmasked)]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in at)
    n, size = max(len(words), 1), len(text)
    letters = sum(map(len, words))
    return [
        len(strength) / n,
        log1p(len(strength)),
        max(strength, default=0.0),
        log1p(len({words[i] for i in at}) + len(set(unmasked))),
        near / n,
        sum(map(words.count, ("you", "your"))) / n,
        _capitals(text) / max(letters, 1),
        max(0, size - letters - low.count(" ")) / size,
        low.count("!") / size,
        len(disguised) / n,
        log1p(len(words)),
    ]


def _capitals(text: str) -> int:
    """Number of letters A-Z."""
    codes = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return int(np.count_nonzero((codes >= 65) & (codes <= 90)))


def feature_column(text: Column, lexicon: dict[str, float]) -> Column:
    @F.pandas_udf("array<double>")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = Weights(lexicon)
        for texts in batches:
            yield pd.Series([features(t, weights) for t in texts], dtype=object)

    return compute(text)


@dataclass
class ToxicityModel:
    """A fitted scorer; without ``trees`` every text gets ``base``."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    steps: tuple[list[float], list[float]]
    base: float

    def score(self, documents: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """``documents`` plus the chance, 0 to 1, that each whole text is toxic."""
        if self.trees is None:
            return documents.withColumn(score_col, F.lit(self.base))
        kept = documents.select(F.struct("*").alias("row"), feature_column(F.col(text_col), self.lexicon).alias("values"))
        raw = self.trees.transform(kept.withColumn("features", array_to_vector("values")))
        return raw.select("row.*", calibrated(vector_to_array("probability")[1], *self.steps).alias(score_col))


def calibrated(raw: Column, bounds: list[float], values: list[float]) -> Column:
    """Piecewise linear through the ``(bound, value)`` points, level beyond both ends."""
    out = F.lit(values[0])
    for i in range(1, len(bounds)):
        width = bounds[i] - bounds[i - 1]
        line = values[i - 1] + (raw - bounds[i - 1]) * ((values[i] - values[i - 1]) / width) if width > 0 else F.lit(values[i])
        out = F.when(raw > bounds[i - 1], line).otherwise(out)
    return F.when(raw >= bounds[-1], F.lit(values[-1])).otherwise(out)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Learn from the labelled rows of ``documents``, a random ``max_documents`` of each kind at most.

    Labels without a document do not count.  Rows whose label is null or neither 0 nor 1 are left out,
    and rows repeated with the same id count as one.  With fewer than ten documents of either kind
    there is nothing to learn, and the model scores every text with the share of toxic ones (0 without
    labels).
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = materialize(known.groupBy("id").agg(F.max("label").alias("label")).join(texts.select("id"), "id", "left_semi"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    total = sum(counts.values())
    if min(counts.get(0, 0), counts.get(1, 0)) < 10:
        return ToxicityModel({}, None, ([], []), counts.get(1, 0) / total if total else 0.0)

    def drawn(label: int) -> DataFrame:
        weight = max(1.0, counts[label] / max_documents)  # documents that each chosen one stands for
        return known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(max_documents).withColumn("weight", F.lit(weight))

    sample = texts.join(F.broadcast(drawn(0).union(drawn(1))), "id").groupBy("id", "label", "weight").agg(F.min("text").alias("text"))
    sample = materialize(sample.withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(4))))

    lexicon = learn_lexicon(sample)
    ready = sample.select("label", "weight", "part", array_to_vector(feature_column(F.col("text"), lexicon)).alias("features"))
    ready = saved_copy(ready, "toxicity", "features").coalesce(2)  # a few numbers per document
    trees = GBTClassifier(labelCol="label", maxIter=12, maxDepth=3, minInstancesPerNode=10, stepSize=0.3, seed=7).fit(ready.where("part > 0"))
    unseen = trees.transform(ready.where("part = 0")).select(F.col("label").cast("double"), "weight", vector_to_array("probability")[1].alias("raw"))
    if unseen.isEmpty():
        return ToxicityModel(lexicon, trees, ([0.0, 1.0], [0.0, 1.0]), 0.0)
    steps = IsotonicRegression(labelCol="label", featuresCol="raw", weightCol="weight").fit(unseen)
    return ToxicityModel(lexicon, trees, (steps.boundaries.toArray().tolist(), steps.predictions.toArray().tolist()), 0.0)
