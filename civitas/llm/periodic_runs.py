"""Runs of repeating words: stretches in which one sequence of words follows itself over and over.

A run of period q is a stretch where every word equals the one q words before it.  Those of at
least ``MIN_REPEATS`` periods are found, whatever their period:

1. **Tiles.** Periods are taken by octave, D to 2D - 1.  Every text is covered with tiles, one
   around each boundary 3D words apart and overlapping its neighbours.  A run of an octave is
   long enough to hold a boundary, and each of its tiles sees at least 3D repeating words of it.
2. **Solve.** A few compared words rule most tiles out.  In each of the others, Z-functions from
   the boundary give how far the text repeats to both sides at every period at once, in time
   linear in the tile.  Periods that only repeat a shorter one are left to the shorter one.
3. **Stitch.** The fragments are shuffled by text and period, and touching ones are joined, which
   gives every run its true ends.

Only texts with a fragment are shuffled, and only to take their repeats out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civitas.llm.batches import sliced, word_hashes
from civitas.session import fresh_work_path

MIN_REPEATS = 4
MIN_WORDS = 6


def z_values(codes: list[int], count: int) -> list[int]:
    """For each place below ``count``, how many codes from there on equal the first ones."""
    z, first, end, n = [0] * count, 0, 0, len(codes)
    for i in range(1, count):
        k = min(end - i, z[i - first]) if i < end else 0
        while i + k < n and codes[k] == codes[i + k]:
            k += 1
        if i + k > end:
            first, end = i, i + k
        z[i] = k
    return z


def tile_fragments(codes: np.ndarray, at: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """``(period, first, end)``: where words around boundary ``at`` equal those a period later."""
    reach = 3 * octave
    ahead = z_values(codes[at : at + reach + 2 * octave].tolist(), 2 * octave)
    # Backwards: the words before the boundary against those before the same place a period on.
    before = codes[at - reach : at][::-1].tolist()
    behind = z_values([*before, -1, *codes[at - reach : at + 2 * octave][::-1].tolist()], reach + 1 + octave + 1)
    for period in range(octave, 2 * octave):
        f, b = min(ahead[period], reach), min(behind[reach + 1 + 2 * octave - period], reach)
        if f + b >= reach and not any(period % d == 0 and ahead[d] >= period - d for d in range(1, period // 2 + 1)):
            yield period, at - b, at + f


def screened(codes: np.ndarray, octave: int) -> np.ndarray:
    """The boundaries that may have ``3 * octave`` repeating words around them.

    One side then has half of them; four words of it are compared at every period of the octave.
    """
    step, half = 3 * octave, (3 * octave + 1) // 2
    n = len(codes) // step - 3

    def same(offset: int) -> np.ndarray:
        first = step + offset
        later = codes[first + octave : first + octave + n * step].reshape(n, step)[:, :octave]
        return codes[first : first + n * step : step, None] == later

    places = {0, half // 4, half // 2, half - 1}
    hit = np.logical_and.reduce([same(o) for o in places]) | np.logical_and.reduce([same(-1 - o) for o in places])
    return step * (1 + np.flatnonzero(hit.any(axis=1)))


def fragments(texts: list[bytes]) -> list[tuple[int, int, int, int]]:
    """``(text, period, first, end)`` for all tiles of all octaves of the given texts."""
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    found, octave = [], 1
    while len(own := np.flatnonzero(counts >= max(MIN_WORDS, MIN_REPEATS * octave))):
        # The texts in a row, each closed by a code that nothing equals, with such codes around.
        pad = 3 * octave
        parts = [np.arange(pad, dtype=np.uint64)]
        for i in own:
            parts += [hashes[ends[i] - counts[i] : ends[i]], np.array([pad + i], dtype=np.uint64)]
        starts = pad + np.cumsum(counts[own] + 1) - counts[own] - 1
        codes = np.concatenate([*parts, pad + len(texts) + np.arange(6 * pad, dtype=np.uint64)])
        for at in screened(codes, octave).tolist():
            for period, first, end in tile_fragments(codes, at, octave):
                k = np.searchsorted(starts, first, side="right") - 1
                found.append((int(own[k]), period, int(first - starts[k]), int(end - starts[k])))
        octave *= 2
    return found


def _solve(frame: pd.DataFrame) -> pd.DataFrame:
    words = [(t or "").encode("utf-8", "replace").split() for t in frame["text"]]
    texts = [b" ".join(w) for w in words]
    own: list[list[dict]] = [[] for _ in texts]
    for i, period, first, end in fragments(texts):
        own[i].append({"period": period, "first": first, "end": end})
    columns = {"id": frame["id"], "text": [t.decode("utf-8") for t in texts], "n_words": [len(w) for w in words], "fragments": own}
    return pd.DataFrame(columns)


def _stitched(pieces: DataFrame) -> DataFrame:
    """``(row, runs)`` from the ``(row, period, first, end)`` fragments."""
    order = Window.partitionBy("row", "period").orderBy("first", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = pieces.withColumn("opens", (reached.isNull() | (F.col("first") > reached)).cast("int"))
    spans = marked.withColumn("span", F.sum("opens").over(order)).groupBy("row", "period", "span").agg(F.min("first").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start") + F.col("period")  # the last period has no equal after it
    runs = spans.withColumn("length", length).where((length >= MIN_WORDS) & (length >= MIN_REPEATS * F.col("period")))
    return runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


@F.pandas_udf(StringType())
def _collapsed(texts: pd.Series, runs: pd.Series) -> pd.Series:
    out = []
    for text, own in zip(texts, runs, strict=True):
        words = text.split(" ")
        keep = np.ones(len(words), dtype=bool)
        for run in own:
            keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
        out.append(" ".join([words[i] for i in np.flatnonzero(keep)]))
    return pd.Series(out, dtype=object)


def collapse_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without its repeats, and where they were.

    Returns one row per input row: the id, ``n_words``, ``runs`` (``start``, ``period`` and
    ``length`` in words, by start and period) and ``text``: the words, joined by single spaces,
    without those that a run holds after its first period.  Words lie between ASCII white space.
    A run has its smallest period, ``MIN_REPEATS`` periods and ``MIN_WORDS`` words at least, and is
    as long as it can be.  A text that is null, empty or blank has no words and gives an empty one.
    Rows with repeated or null ids are told apart; other columns are ignored; an empty table gives
    no rows.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = "array<struct<period: bigint, first: bigint, end: bigint>>"
    solved = rows.mapInPandas(sliced(_solve), f"id {rows.schema['id'].dataType.simpleString()}, text string, n_words bigint, fragments {kind}")
    path = fresh_work_path(spark, "periodic_runs", "solved")
    solved.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    saved = spark.read.parquet(path)

    none = F.array().cast("array<struct<start: bigint, period: bigint, length: bigint>>")
    repeating = saved.where(F.size("fragments") > 0)
    runs = _stitched(repeating.select("row", F.inline("fragments")))
    told = repeating.select("row", "id", "text", "n_words").join(runs, "row", "left").withColumn("runs", F.coalesce("runs", none))
    changed = told.select("id", "n_words", "runs", F.when(F.size("runs") > 0, _collapsed("text", "runs")).otherwise(F.col("text")).alias("text"))
    plain = saved.where(F.size("fragments") == 0).select("id", "n_words", none.alias("runs"), "text")
    return plain.union(changed).withColumnRenamed("id", id_col)
