"""Byte-level BPE encoding and decoding with a given vocabulary.

A word starts as a doubly linked list of its bytes.  A heap holds the rank of every adjacent
pair that can merge; the lowest rank, then the leftmost pair, merges first.  A merge relinks
two neighbours and pushes the pairs it creates; entries whose pair has changed meanwhile are
stale and are skipped when they surface.  A word of n bytes takes O(n log n) steps, so even
one that fills a whole document is no problem.  Decoding joins the vocabulary's byte strings.

Words repeat, so each task keeps the ids of words it has met, up to a bound.  It forgets them at
its end, because its Python worker lives on and would hold them through all later work.
"""

from __future__ import annotations

import heapq
import json
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.batches import sliced

# Splits text into words before merging: contractions, then letters, digits or other signs
# with the space before them, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Words a task remembers (about 150 bytes each) before it starts afresh.
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED = 40


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files, mapped to the byte.

    Bytes that print as a visible Latin-1 sign stand for themselves; the others take the
    letters from U+0100 on, in byte order.
    """
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or (b >= 0xA1 and b != 0xAD)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class BytePairCodec(dict):
    """Encodes and decodes text; as a mapping, the packed ids of each remembered word."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.base = 1 + max([*vocab.values(), *self.special.values()])
        self.pieces = {i: bytes(letters[c] for c in piece) for piece, i in vocab.items() if piece not in self.special}
        self.pieces |= {i: text.encode() for text, i in self.special.items()}
        self.byte_ids = [0] * 256
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(vocab[left] * self.base + vocab[right], rank)
            self.merged.append(vocab[left + right])
        self.split = regex.compile(SPLIT_PATTERN).findall
        found = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, found)) + ")").split if found else lambda text: [text]

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        ids, rank_of, base, n = [self.byte_ids[b] for b in word], self.ranks.get, self.base, len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []
        for i in range(n - 1):
            rank = rank_of(ids[i] * base + ids[i + 1])
            if rank is not None:
                heap.append((rank, i))
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or rank_of(ids[i] * base + ids[j]) != rank:
                continue
            ids[i], ids[j] = self.merged[rank], -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                rank = rank_of(ids[i] * base + ids[k])
                if rank is not None:
                    heapq.heappush(heap, (rank, i))
            h = before[i]
            if h >= 0:
                rank = rank_of(ids[h] * base + ids[i])
                if rank is not None:
                    heapq.heappush(heap, (rank, h))
        return [i for i in ids if i >= 0]

    def __missing__(self, word: str) -> bytes:
        ids = self.merge(word.encode("utf-8", "replace"))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Token ids as consecutive little-endian unsigned 32-bit integers."""
        packed = []
        for part in self.cut(text or ""):
            if part in self.special:
                packed.append(struct.pack("<I", self.special[part]))
            else:
                packed.extend(map(self.__getitem__, self.split(part)))
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


_CODECS: dict[str, BytePairCodec] = {}


def codec(definition: str) -> BytePairCodec:
    """The codec of a tokenizer definition, built once per Python process."""
    if definition not in _CODECS:
        _CODECS.clear()
        _CODECS[definition] = BytePairCodec(definition)
    return _CODECS[definition]


def encoded(frames: Iterator[pd.DataFrame], definition: str) -> Iterator[pd.DataFrame]:
    """``(id, ids, decoded)`` of the ``(id, text)`` rows of one task."""
    own = codec(definition)

    def work(frame: pd.DataFrame) -> pd.DataFrame:
        ids = [own.encode(text) for text in frame["text"]]
        return pd.DataFrame({"id": frame["id"], "ids": ids, "decoded": [own.decode(x) for x in ids]})

    try:
        yield from sliced(work)(frames)
    finally:
        own.clear()


def encode_documents(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns one row per input row: the id, ``ids`` (packed little-endian unsigned 32-bit
    integers), ``n_tokens`` and ``decoded`` (the text that the ids stand for).  A null text
    counts as empty and has no tokens.  Texts that spell out a special token get its id.
    Other columns are ignored; an empty table gives no rows.  ``tokenizer_file`` is a
    byte-level BPE definition in JSON that the driver can read; tasks get its content.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInPandas(lambda frames: encoded(frames, definition.value), f"id {rows.schema['id'].dataType.simpleString()}, ids binary, decoded string")
    return found.select(F.col("id").alias(id_col), "ids", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), "decoded")
