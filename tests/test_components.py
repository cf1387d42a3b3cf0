"""Connected components of stars, chains and random graphs."""

import random

from civitas.operators import components
from civitas.operators.components import connected_components


def smallest_reachable(links):
    root = {n: n for link in links for n in link}

    def find(n):
        while root[n] != n:
            root[n] = n = root[root[n]]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in root}


def test_components(spark):
    chain = [(i, i + 1) for i in range(12)]
    star = [(100, i) for i in range(101, 140)] + [(150, 120)]
    links = spark.createDataFrame([*chain, *star, (201, 200), (200, 201)], "a bigint, b bigint")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {n: roots[n] for n in range(13)} == dict.fromkeys(range(13), 0)
    assert {roots[n] for n in (*range(100, 140), 150)} == {100} and roots[200] == roots[201] == 200
    assert connected_components(links.limit(0)).count() == 0


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    saved, save = [], components.saved_copy
    monkeypatch.setattr(components, "saved_copy", lambda *args: saved.append(1) or save(*args))
    links = spark.range(10_000).selectExpr("id AS a", "id + 1 AS b")
    found = connected_components(links)
    assert found.where("root = 0").count() == found.count() == 10_001
    assert len(saved) <= 3 * 20  # three tables a round


def test_random_graphs_equal_union_find(spark):
    rng = random.Random(8)
    links = [(f"n{rng.randrange(3_000)}", f"n{rng.randrange(3_000)}") for _ in range(1_700)]
    links += [("hub", f"n{i}") for i in range(0, 400, 7)] + [("self", "self")]
    frame = spark.createDataFrame(links, "a string, b string")
    assert {r.node: r.root for r in connected_components(frame).collect()} == smallest_reachable(links)
