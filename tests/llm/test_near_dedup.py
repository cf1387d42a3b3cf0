"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pytest

from civitas.llm import near_dedup
from civitas.llm.near_dedup import near_duplicate_groups, shingle_set, sketch

SCHEMA = "doc_id bigint, text string, key string, digest int"


def groups(spark, rows, **options):
    frame = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA)
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(frame, **options).collect()}


def all_pairs(rows, size):
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    ids = sorted(i for i in sets if sets[i])
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def edited(rng, words, changes):
    out = list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


@pytest.mark.parametrize("size", [2, 5])
def test_equals_comparison_of_all_pairs(spark, size):
    rng = random.Random(size)
    rows, chain = [], [f"w{rng.randrange(900)}" for _ in range(150)]
    original = [f"w{rng.randrange(900)}" for _ in range(150)]
    for i in range(120):  # copies of one original that are further from each other than from it
        rows.append((1000 - i, edited(rng, original, rng.randrange(1, 12))))
    rows.append((500, " ".join(original)))
    for i in range(12):  # each a small edit of the one before
        chain = edited(rng, chain, 2).split()
        rows.append((2000 + i, " ".join(chain)))
    rows += [(3000 + i, " ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(1, 80)))) for i in range(60)]
    rows += [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "Été one"), (8, "été one")]
    rows += [(9, "same words again " * 4000), (10, "same  words\nAGAIN " * 4000)]
    assert groups(spark, rows, shingle_words=size) == all_pairs(rows, size)


def test_repeated_rows_and_empty_table(spark):
    assert groups(spark, []) == {}
    frame = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b c")], "doc_id bigint, text string")
    assert sorted(tuple(r) for r in near_duplicate_groups(frame).collect()) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    for n in (3, 40, 2000):
        a = rng.integers(0, 2**63, n, dtype=np.uint64)
        b = np.concatenate([a[: n * 2 // 3], rng.integers(0, 2**63, n - n * 2 // 3, dtype=np.uint64)])
        both = len(np.intersect1d(a, b))
        found = sketch(np.concatenate([a, b]), np.repeat([0, 1], n), 2, 640)
        assert abs((found[0] == found[1]).mean() - both / (2 * n - both)) < 0.08


def test_small_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 2_000)
    rng = random.Random(9)
    original = [f"w{rng.randrange(900)}" for _ in range(100)]
    # Pairs of heavy edits are close to each other, but too far from the rest of their group.
    rows = [(i, edited(rng, original, rng.randrange(1, 9))) for i in range(150)]
    for i in range(25):
        far = edited(rng, original, 14).split()
        rows += [(1000 + 2 * i, " ".join(far)), (1001 + 2 * i, edited(rng, far, 1))]
    assert groups(spark, rows, shingle_words=2) == all_pairs(rows, 2)
