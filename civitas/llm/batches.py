"""Work on Arrow batches of texts inside tasks: bounded slices and word hashes.

Words are found and hashed for a whole slice at once in numpy, so a task spends its time in
compiled loops and holds no more than one slice of working memory beyond the batch itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

# Characters of text worked on at once; a longer single text is a slice of its own.
SLICE_CHARS = 2_000_000

WHITE_SPACE = b" \t\n\r\x0b\x0c"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def text_slices(frame: pd.DataFrame, text_col: str = "text", chars: int = SLICE_CHARS) -> Iterator[pd.DataFrame]:
    """Consecutive row slices of ``frame`` holding about ``chars`` characters of text each."""
    if frame.empty:
        return
    sizes = frame[text_col].str.len().fillna(0).to_numpy(dtype=np.int64)
    piece = (np.cumsum(sizes) - sizes) // chars
    for _, rows in frame.groupby(piece, sort=True):
        yield rows


def sliced(work: Callable[[pd.DataFrame], pd.DataFrame], text_col: str = "text") -> Callable:
    """A ``mapInPandas`` function that applies ``work`` to each slice of each batch."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rows in text_slices(frame, text_col):
                yield work(rows)

    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def word_places(texts: list[bytes], separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one array of bytes, where each word starts and ends in it, and words per text."""
    edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
    data = np.frombuffer(separators[:1].join([*texts, b""]), dtype=np.uint8)
    inside = np.ones(256, dtype=np.int8)
    inside[list(separators)] = 0
    change = np.diff(inside[data], prepend=np.int8(0), append=np.int8(0))
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    return data, starts, ends, np.diff(np.searchsorted(starts, edges))


def word_hashes(texts: list[bytes], separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in order, and the number of words of each text."""
    data, starts, ends, counts = word_places(texts, separators)
    return place_hashes(data, starts, ends), counts


def place_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the given stretches of bytes."""
    length = ends - starts
    hashes = length.astype(np.uint64)
    active, at = np.arange(len(starts)), 0
    while len(active):
        hashes[active] = (hashes[active] ^ data[starts[active] + at]) * _ODD
        at += 1
        active = active[length[active] > at]
        if at % 8 == 0:  # long words keep all their bytes in play
            hashes[active] = mix(hashes[active])
    return mix(hashes)
