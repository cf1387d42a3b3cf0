"""Near-duplicate groups by fast similarity sketching, banding and exact verification.

1. **Sketch.** Every text becomes the set of its word shingles, and the set a sketch of
   ``bands * rows`` coordinates.  Round ``i`` throws each shingle into a random coordinate
   with a random value that is larger than all values of earlier rounds; a coordinate keeps
   its minimum.  Rounds end when all coordinates are filled; from round ``size`` on, each
   round aims at one fixed coordinate, so at most ``2 * size`` rounds fill them all.  The
   share of equal coordinates of two sketches estimates their Jaccard similarity with the
   concentration of independent samples, at one or two hashes per shingle for a usual text
   instead of one per coordinate.
2. **Collapse.** Texts with the same shingle set are one node from here on, however many
   copies there are.
3. **Band.** Nodes that agree on all coordinates of a band share a bucket.  Each is paired
   with the head of its bucket only, never all with all.  The head is the member that shares
   most buckets with others: in a group of edited copies that is the original.
4. **Verify.** Paired texts are compared on their full shingle sets.
5. **Connect.** Links are contracted to components.  Where a bucket still holds several of
   them, the members outside its main one are compared with the rest in blocks of bounded size,
   so no link that banding finds is lost.  A block counts shared shingles through an index and
   returns links only, never pairs that fail.

With 32 bands of 5 rows, a pair at similarity 0.8 shares no bucket with a chance of 3 in a
million, and less above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.llm.batches import mix, sliced, word_hashes
from civitas.operators.components import connected_components
from civitas.session import fresh_work_path, materialize

BANDS, ROWS = 32, 5
SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Shingles in a block of texts that one task compares with another block.
BLOCK_SHINGLES = 2_000_000

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64((1 << 48) - 1)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingle_set(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    """The distinct shingles of ``size`` words; all words as one shingle if there are fewer."""
    words = words_of(text)
    if len(words) < size:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(size)), strict=False))


def sketch(values: np.ndarray, owner: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """Sketches of ``n_sets`` non-empty sets; ``owner`` names the set of each hashed element."""
    out = np.full(n_sets * size, _EMPTY)
    for i in range(2 * size):
        x = mix(values ^ np.uint64((i + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        at = (x >> np.uint64(48)).astype(np.int64) * size >> 16 if i < size else i - size
        np.minimum.at(out, owner * size + at, np.uint64(i << 48) | (x & _LOW))
        open_sets = (out.reshape(n_sets, size) == _EMPTY).any(axis=1)
        if not open_sets.any():
            break
        rest = open_sets[owner]
        if not rest.all():
            values, owner = values[rest], owner[rest]
    return out.reshape(n_sets, size)


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per set and band; equal keys stand for equal coordinates."""
    parts = sketches.reshape(len(sketches), bands, -1)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sketches), 1))
    for r in range(parts.shape[2]):
        keys = mix(keys ^ mix(parts[:, :, r]))
    return keys.view(np.int64)


def shingle_hashes(texts: pd.Series, size: int) -> list[np.ndarray]:
    """The hashed distinct shingles of each text, in order; as many as ``shingle_set`` has."""
    hashes, counts = word_hashes([(t or "").encode("utf-8", "replace").lower() for t in texts])
    sets = []
    for end, n in zip(np.cumsum(counts), counts, strict=True):
        words = hashes[end - n : end]
        last = max(min(n, 1), n - size + 1)
        grams = words[:last].copy()
        for j in range(1, min(size, n)):
            grams = mix(grams) + words[j : j + last]
        sets.append(np.unique(grams))
    return sets


def _sketch_rows(size: int, bands: int, rows: int):
    def work(frame: pd.DataFrame) -> pd.DataFrame:
        sets = shingle_hashes(frame["text"], size)
        sizes = np.array([len(s) for s in sets])
        filled = np.flatnonzero(sizes)
        keys: list[np.ndarray | None] = [None] * len(sets)
        if len(filled):
            owner = np.repeat(np.arange(len(filled)), sizes[filled])
            for i, k in zip(filled, band_keys(sketch(np.concatenate(sets), owner, len(filled), bands * rows), bands), strict=True):
                keys[i] = k
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        return pd.DataFrame({"id": frame["id"].to_numpy(), "n": sizes, "digest": digests, "keys": keys})

    return work


def verified(pairs: DataFrame, texts: DataFrame, size: int, min_percent: int) -> DataFrame:
    """The ``(a, b)`` pairs of nodes whose full shingle sets are at least ``min_percent`` % similar."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, head_set = None, set()
        for frame in frames:
            same = []
            for head, text in zip(frame["text_b"], frame["text_a"], strict=True):
                if head != last:  # pairs with the same head follow each other
                    last, head_set = head, shingle_set(head, size)
                own_set = shingle_set(text, size)
                both = len(head_set & own_set)
                same.append(100 * both >= min_percent * (len(head_set) + len(own_set) - both))
            yield frame.loc[same, ["rank_a", "id_a", "rank_b", "id_b"]]

    flat = pairs.distinct().select(F.col("a.rank").alias("rank_a"), F.col("a.id").alias("id_a"), F.col("b.rank").alias("rank_b"), F.col("b.id").alias("id_b"))
    with_texts = flat.join(texts.toDF("id_a", "text_a"), "id_a").join(texts.toDF("id_b", "text_b"), "id_b")
    same = with_texts.mapInPandas(compare, "rank_a bigint, id_a bigint, rank_b bigint, id_b bigint")
    return materialize(same.selectExpr("struct(rank_a AS rank, id_a AS id) AS a", "struct(rank_b AS rank, id_b AS id) AS b"))


def links_in_block(frame: pd.DataFrame, size: int, min_percent: int) -> pd.DataFrame:
    """Links from the asking rows of a block to the others, one for each component they reach."""
    sets = shingle_hashes(frame["text"], size)
    sizes, asks = np.array([len(s) for s in sets]), frame["asks"].to_numpy(dtype=bool)
    others, asking = np.flatnonzero(~asks), np.flatnonzero(asks)
    found: list[tuple[int, int]] = []
    if len(others):
        values, owner = np.concatenate([sets[i] for i in others]), np.repeat(others, sizes[others])
        order = np.argsort(values, kind="stable")
        values, owner, roots = values[order], owner[order], frame["root"].to_numpy()
        for i in asking:
            first, end = np.searchsorted(values, sets[i]), np.searchsorted(values, sets[i], side="right")
            many = end - first
            places = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
            both = np.bincount(owner[places], minlength=len(sets))
            near = np.flatnonzero((both > 0) & (100 * both >= min_percent * (sizes + sizes[i] - both)) & (roots != roots[i]))
            found.extend((i, near[j]) for j in np.unique(roots[near], return_index=True)[1])
    a, b = (frame[["rank", "id"]].iloc[[pair[k] for pair in found]].reset_index(drop=True) for k in (0, 1))
    return pd.DataFrame({"rank_a": a["rank"], "id_a": a["id"], "rank_b": b["rank"], "id_b": b["id"]})


def _links_left(members: DataFrame, roots: DataFrame, texts: DataFrame, size: int, min_percent: int) -> DataFrame:
    """``(a, b)`` links between members of a bucket that are still in different components."""
    bucket = Window.partitionBy("key")
    labelled = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sized = labelled.withColumn("same", F.count(F.lit(1)).over(Window.partitionBy("key", "root")))
    sized = sized.select("*", F.max(F.struct("same", "root")).over(bucket).alias("main"), F.count(F.lit(1)).over(bucket).alias("members"))
    mixed = sized.where("main.same < members").select("node", "n", F.col("root.id").alias("root"), F.col("main.root.id").alias("cluster"))
    # Buckets with the same main component are one cluster; who is outside it anywhere asks.
    rows = materialize(mixed.distinct())
    asks = F.col("root") != F.col("cluster")

    def parts(n: Column) -> Column:
        return F.ceil(F.coalesce(F.sum(n), F.lit(0)) / BLOCK_SHINGLES).cast("int")

    blocks = rows.groupBy("cluster").agg(parts(F.col("n")).alias("all_parts"), parts(F.when(asks, F.col("n"))).alias("ask_parts"))
    rows = rows.join(blocks.where("ask_parts > 0"), "cluster")
    # Every part of the askers meets every part of the cluster in a block (part, ask_part).
    own = F.xxhash64("node.id")
    part, ask_part = (F.pmod(own, F.col(n)).cast("int") for n in ("all_parts", "ask_parts"))
    every_part, every_ask_part = (F.sequence(F.lit(0), F.col(n) - 1) for n in ("all_parts", "ask_parts"))

    def sent(asking: Column, to_part: Column, to_ask_part: Column) -> Column:
        return F.struct(asking.alias("asks"), to_part.alias("parts"), to_ask_part.alias("ask_parts"))

    stay, ask = sent(F.lit(False), F.array(part), every_ask_part), sent(F.lit(True), every_part, F.array(ask_part))
    placed = rows.select("cluster", "node", "root", F.inline(F.when(asks, F.array(stay, ask)).otherwise(F.array(stay))))
    placed = placed.select("cluster", "node", "root", "asks", F.explode("parts").alias("part"), "ask_parts")
    placed = placed.select("cluster", "node.rank", "node.id", "root", "asks", "part", F.explode("ask_parts").alias("ask_part"))
    found = placed.join(texts, "id").groupBy("cluster", "part", "ask_part").applyInPandas(
        lambda frame: links_in_block(frame, size, min_percent), "rank_a bigint, id_a bigint, rank_b bigint, id_b bigint"
    )
    return found.selectExpr("struct(rank_a AS rank, id_a AS id) AS a", "struct(rank_b AS rank, id_b AS id) AS b")


def _linked_nodes(members: DataFrame, texts: DataFrame, size: int, min_percent: int) -> DataFrame:
    """``(node, root)`` of all nodes that are linked, from the ``(key, node, n)`` bucket members."""
    head = F.min(F.struct("node", "n")).over(Window.partitionBy("key")).alias("head")
    headed = members.select("key", "node", "n", head).where("node != head.node")
    near_size = f"100 * least(n, head.n) >= {min_percent} * greatest(n, head.n)"
    links = verified(headed.where(near_size).selectExpr("node AS a", "head.node AS b"), texts, size, min_percent)
    roots = connected_components(links)
    more = verified(_links_left(headed.drop("head"), roots, texts, size, min_percent), texts, size, min_percent)
    return roots if more.isEmpty() else connected_components(links.union(more))


def near_duplicate_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per input row: the id, ``n_shingles`` (distinct shingles), ``component_id``
    (the smallest id that links of at least ``min_percent`` % similarity reach) and ``kept``
    (true for that document itself).  Texts that are null or have no word belong to no group.
    Repeated rows get the same answer each time; other columns are ignored; an empty table
    gives no rows.  Ids are whole numbers.
    """
    spark = documents.sparkSession

    def saved(frame: DataFrame, name: str) -> DataFrame:
        path = fresh_work_path(spark, "near_dedup", name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketched = texts.mapInPandas(sliced(_sketch_rows(shingle_words, bands, rows)), "id bigint, n bigint, digest binary, keys array<bigint>")
    sketches = saved(sketched, "sketches")
    nodes = sketches.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("keys").alias("keys"))
    met = nodes.select("id", "n", F.explode("keys").alias("key")).withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("key")))
    met = saved(met.where("members > 1"), "buckets")

    # Nodes are ordered by how many others they meet, most first, then by id.
    ranks = materialize(met.groupBy("id").agg((-F.sum("members")).alias("rank")))
    members = met.join(ranks, "id").select("key", F.struct("rank", "id").alias("node"), "n")
    compared = saved(texts.join(ranks, "id", "left_semi").dropDuplicates(["id"]), "compared")
    roots = _linked_nodes(members, compared, shingle_words, min_percent)

    least = roots.groupBy("root").agg(F.min("node.id").alias("component_id"))
    roots = roots.join(least, "root").select(F.col("node.id").alias("id"), "component_id")
    of_set = nodes.select("digest", "id").join(roots, "id", "left").select("digest", F.coalesce("component_id", "id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return (
        sketches.select("id", "n", "digest")
        .join(of_set, "digest", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
    )
