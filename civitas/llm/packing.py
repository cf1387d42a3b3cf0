"""Packing of tokenized documents into training sequences of fixed size, with few gaps.

1. **Tokens.** Every text is encoded with a given tokenizer and closed by an end token.  What is
   longer than a sequence is cut into pieces.
2. **First fit.** Pieces are dealt at random into groups of bounded size.  In each, the longest
   piece comes first and goes where it leaves the least room.
3. **Local search.** The emptiest sequence of a group then gives pieces to fuller ones: it moves
   one, or exchanges one for one, two for one or one for two.  Each step raises the sum of squared
   fills, so steps come to an end, and sequences that run empty are gone.
4. **Rounds.** Each group hands its emptiest sequences on.  Their pieces form fewer groups in the
   next round, until one group packs what is left of all.

Only the lengths of pieces are shuffled, never their tokens.
"""

from __future__ import annotations

import os
from array import array
from functools import reduce
from itertools import chain, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civitas.llm.batches import place_hashes, sliced, word_places
from civitas.session import fresh_work_path

CAPACITY = 4096
END_TOKEN = 1

GROUP_PIECES = 20_000
# Of a group's sequences, at most one in so many goes on to the next round.
HANDED_ON = 16
# Donors in a row that empty no sequence and so end a search; receivers tried for each donor.
PATIENCE, RECEIVERS = 32, 32
# Sequences of more pieces exchange them one for one only: small pieces fill every gap.
PAIRED_PIECES = 64

REMEMBERED_WORDS = 1_000_000

# How the tokenizer splits text in lower case into the units that it encodes one by one.
_UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall


class WordTokenizer(dict):
    """Encodes texts word by word; as a mapping, the packed ids of each remembered word's hash.

    The tokenizer drops white space and never joins words across it, so each word is encoded once,
    from units that many words share.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The merges alone: all that units of visible ASCII signs in lower case need.
        self.merges = Tokenizer(self.tokenizer.model)
        self.units: dict[str, bytes] = {}

    def _learn(self, words: dict[int, str]) -> None:
        split: dict[int, list[str]] = {}
        for k, w in words.items():
            if w.isascii() and w.isalpha():
                split[k] = [w.lower()]
            else:
                # Signs that combine, and special tokens, are left to the tokenizer as they are.
                split[k] = [w] if max(w) >= "\u0300" or "<|" in w else _UNITS(w.lower())
        plain, other = [], []
        for u in set(chain.from_iterable(split.values())) - self.units.keys():
            (plain if u.isascii() and u.isprintable() and "<|" not in u else other).append(u)
        for tokenizer, units in ((self.merges, plain), (self.tokenizer, other)):
            coded = tokenizer.encode_batch_fast(units, add_special_tokens=False)
            self.units.update((u, array("I", c.ids).tobytes()) for u, c in zip(units, coded, strict=True))
        self.update((k, b"".join([self.units[u] for u in units])) for k, units in split.items())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        data, starts, ends, counts = word_places([t.encode("utf-8", "replace") for t in texts])
        different, first, kind = np.unique(place_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.units.clear()
        whole, keys = data.tobytes(), different.tolist()
        new = [i for i, key in enumerate(keys) if key not in self]
        places = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
        self._learn({keys[i]: whole[a:b].decode("utf-8") for i, (a, b) in zip(new, places, strict=True)})
        own = [self[key] for key in keys]
        # The ids of the different words in a row, and from them those of every word in place.
        pool, sizes = np.frombuffer(b"".join(own), "<u4"), np.array([len(i) // 4 for i in own], dtype=np.int64)
        length = sizes[kind]
        ids = pool[np.repeat((np.cumsum(sizes) - sizes)[kind] - np.cumsum(length) + length, length) + np.arange(length.sum())]
        upto = np.append(0, np.cumsum(length))[np.cumsum(counts)]
        return np.split(ids, upto[:-1])


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, built once per Python process."""
    if definition not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[definition] = WordTokenizer(definition)
    return _TOKENIZERS[definition]


def token_pieces(
    documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, end_token: int = END_TOKEN
) -> DataFrame:
    """The tokens of every whole text and an end token, cut into pieces of ``capacity`` at most.

    Returns the id, ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``
    and ``ids`` (packed little-endian unsigned 32-bit integers).  A text that is null, empty or
    blank has just the end token.  A row repeated with the same id is a document of its own.  Other
    columns are ignored; an empty table gives no rows.  ``tokenizer_file`` is a definition in JSON
    that the driver can read, of a tokenizer that drops white space; tasks get its content.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())
    end, size = np.array([end_token], "<u4").tobytes(), 4 * capacity

    def work(frame: pd.DataFrame) -> pd.DataFrame:
        ids = [i.tobytes() + end for i in _tokenizer(definition.value).encode([t or "" for t in frame["text"]])]
        cuts = [(row, at) for row, whole in enumerate(ids) for at in range(0, len(whole), size)]
        rows, at = np.array(cuts, dtype=np.int64).reshape(-1, 2).T
        parts = [ids[row][a : a + size] for row, a in cuts]
        columns = {"id": frame["id"].iloc[rows].reset_index(drop=True), "piece": at // size, "start": at // 4}
        return pd.DataFrame(columns | {"length": [len(p) // 4 for p in parts], "ids": parts})

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(sliced(work), f"id {kind}, piece int, start bigint, length bigint, ids binary").withColumnRenamed("id", id_col)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of places in ``lengths``: each, longest first, goes to the bin it leaves least room in."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a bin has room r
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(i)
        room -= lengths[i]
        by_room.setdefault(room, []).append(chosen)
        rooms |= 1 << room
    return bins


def _choices(lengths: np.ndarray) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """Total lengths of no piece, of each piece and of each pair, and the places of the pieces."""
    n = len(lengths)
    places: list[tuple[int, ...]] = [(), *((i,) for i in range(n))]
    totals = [np.zeros(1, np.int64), lengths]
    if n <= PAIRED_PIECES:
        first, second = np.triu_indices(n, 1)
        totals.append(lengths[first] + lengths[second])
        places += zip(first.tolist(), second.tolist(), strict=True)
    return np.concatenate(totals), places


def _transfer(donor: list[int], receiver: list[int], lengths: np.ndarray, room: int) -> int:
    """Exchange pieces so that ``receiver`` gains as much as it has room for; returns the gain."""
    given, given_places = _choices(lengths[donor])
    back, back_places = _choices(lengths[receiver])
    order = np.argsort(back, kind="stable")
    # For each gift, the least to take back that leaves the receiver within its size.
    least = np.minimum(np.searchsorted(back[order], given - room), len(back) - 1)
    gain = given - back[order][least]
    gain[gain > room] = 0
    i = int(gain.argmax())
    if gain[i] <= 0:
        return 0
    out, back_out = given_places[i], back_places[order[least[i]]]
    moved, returned = [donor[k] for k in out], [receiver[k] for k in back_out]
    donor[:] = [p for k, p in enumerate(donor) if k not in out] + returned
    receiver[:] = [p for k, p in enumerate(receiver) if k not in back_out] + moved
    return int(gain[i])


def local_search(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """``bins`` after exchanges from emptier to fuller ones; emptied ones are gone."""
    fill = [int(lengths[b].sum()) for b in bins]
    least, left, failures = -(-sum(fill) // capacity), len(bins), 0

    def give(a: int, b: int) -> None:
        while 0 < fill[a] <= fill[b] < capacity:
            gain = _transfer(bins[a], bins[b], lengths, capacity - fill[b])
            if not gain:
                break
            fill[a] -= gain
            fill[b] += gain

    donors = sorted((i for i in range(len(bins)) if fill[i] < capacity), key=fill.__getitem__)
    rests: list[int] = []  # donors that kept something, which may fit together
    for at, donor in enumerate(donors):
        if left <= least or failures == PATIENCE:
            break
        for receiver in islice((i for i in donors[at + 1 :] if fill[i] < capacity), RECEIVERS):
            give(donor, receiver)
        for rest in rests[-RECEIVERS:]:
            give(*sorted((donor, rest), key=fill.__getitem__))
        rests = [i for i in [*rests, donor] if 0 < fill[i] < capacity]
        now = sum(map(bool, fill))
        failures, left = (0 if now < left else failures + 1), now
    return [b for b in bins if b]


def _packed(frame: pd.DataFrame, capacity: int, number: int, last: bool) -> pd.DataFrame:
    lengths = frame["length"].to_numpy(dtype=np.int64)
    bins = local_search(best_fit(lengths.tolist(), capacity), lengths, capacity)
    fill = np.array([lengths[b].sum() for b in bins])
    # The emptiest go on, as long as there is a further round.
    goes_on = np.zeros(len(bins), dtype=bool)
    if not last:
        goes_on[np.argsort(fill, kind="stable")[: len(bins) // HANDED_ON + 1]] = True
        goes_on &= fill < capacity
    order, sizes = np.concatenate(bins), [len(b) for b in bins]
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.cumsum(fill) - fill
    place = np.repeat(np.arange(len(bins)), sizes)
    sequence = (np.int64(number) << 56) + (np.int64(frame["part"].iloc[0]) << 20) + place
    return pd.DataFrame({"key": frame["key"].to_numpy()[order], "sequence_id": sequence, "offset": before - first[place], "length": lengths[order], "goes_on": goes_on[place]})


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``: where each lies in which sequence.

    Every row is a piece of 1 to ``capacity`` tokens; rows with another or no length raise an error.
    Sequences have no gaps before their end.  Equal rows are different pieces; an empty table gives
    no rows.
    """
    spark = pieces.sparkSession

    def saved(frame: DataFrame, name: str) -> DataFrame:
        path = fresh_work_path(spark, "packing", name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    rows = saved(pieces.select(F.struct(*pieces.columns).alias("row"), F.monotonically_increasing_id().alias("key")), "pieces")
    length = F.col(f"row.{length_col}")
    fits = F.coalesce(length.between(1, capacity), F.lit(False))
    left = rows.select("key", F.when(fits, length).otherwise(F.raise_error(F.lit(f"a piece must have 1 to {capacity} tokens"))).cast("bigint").alias("length"))
    rounds: list[DataFrame] = []
    while True:
        parts = left.count() // GROUP_PIECES + 1
        number, last = len(rounds), parts == 1
        dealt = left.select("key", "length", F.pmod(F.xxhash64("key", F.lit(number)), F.lit(parts)).alias("part"))
        packed = dealt.groupBy("part").applyInPandas(
            lambda frame: _packed(frame, capacity, number, last), "key bigint, sequence_id bigint, offset bigint, length bigint, goes_on boolean"
        )
        done = saved(packed, "round")
        rounds.append(done.where("NOT goes_on").select("key", "sequence_id", "offset"))
        if last:
            return rows.join(reduce(DataFrame.union, rounds), "key").select("row.*", "sequence_id", "offset")
        left = done.where("goes_on").select("key", "length")
