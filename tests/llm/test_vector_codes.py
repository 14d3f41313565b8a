"""Vector codes against k-means that compares every part with every entry."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecraft.llm.vector_codes import ball_tree, compress, nearest_entries


def brute_force(rows, parts, entries, rounds):
    """{vec_id: (code, error)} and the codebooks, in plain Python integers."""
    ids = sorted(rows)
    width = -(-len(rows[ids[0]]) // parts)
    cut = {i: [tuple((list(rows[i]) + [0] * parts)[p * width:(p + 1) * width]) for p in range(parts)] for i in ids}
    books = [[cut[i][p] for i in ids[:entries]] for p in range(parts)]

    def nearest(p, point):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for i in ids:
                groups.setdefault(nearest(p, cut[i][p])[1], []).append(cut[i][p])
            books[p] = [tuple(sum(c) // len(c) for c in zip(*groups[e])) if e in groups else old for e, old in enumerate(books[p])]
    found = {i: [nearest(p, cut[i][p]) for p in range(parts)] for i in ids}
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    centres = [[draw.randint(-400, 400) for _ in range(12)] for _ in range(9)]
    made = [[c + draw.randint(-30, 30) for c in draw.choice(centres)] for _ in range(500)]
    made += [made[3]] * 150 + [[0] * 12] * 40 + [[draw.randint(-2, 2) for _ in range(12)] for _ in range(200)]
    return {i * 3: row for i, row in enumerate(made)}


@pytest.mark.parametrize("parts, entries, rounds, block", [(4, 16, 4, 1024), (4, 5, 2, 64), (5, 16, 1, 300), (1, 2, 3, 1)])
def test_equals_comparing_all(spark, rows, parts, entries, rounds, block):
    kept = dict(list(rows.items())[:80]) if block == 1 else rows
    table = spark.createDataFrame([(i, [float(x) for x in r], "own") for i, r in kept.items()], "vec_id long, vector array<double>, code string").repartition(3)
    codes, books = compress(table, parts, entries, rounds, block)
    expected, expected_books = brute_force(kept, parts, entries, rounds)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert [[tuple(e) for e in book] for book in books.tolist()] == expected_books


def test_most_points_of_clusters_are_never_looked_at():
    draw = np.random.default_rng(1)
    book = np.array([[0, 0], [5000, 0], [0, 5000], [5000, 5000]])
    points = np.repeat(book, 250, axis=0) + draw.integers(-200, 200, (1000, 2))
    owned, places, _ = nearest_entries(ball_tree(points), book)
    assert len(places) == 0 and len(owned) < 20 and sum(end - start for start, end, *_ in owned) == 1000


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, []), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("-inf"), 1.0]), (None, [1.0, 1.0]),
            (7, [3.0]), (8, [2.0**40, 0.0]), (9, [5.0, 5.0])]
    codes, books = compress(spark.createDataFrame(rows, "vec_id long, vector array<double>"), parts=2)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == {1: ("0000", 0), 9: ("0101", 0), 7: (None, None), 8: (None, None)}
    assert books.shape == (2, 2, 1)


def test_empty_table(spark):
    codes, books = compress(spark.createDataFrame([(1, [1.0])], "vec_id long, vector array<double>").where(F.lit(False)))
    assert codes.collect() == [] and books.size == 0
