"""Exact search against scores of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from scorecraft.llm.exact_search import exact_top_k


def brute_force(rows, k):
    sound = {r.vec_id: r.vector for r in rows if r.vector and all(x is not None and abs(x) < float("inf") for x in r.vector)}
    out = []
    for query in sorted(v for v in sound if v % 5 == 0):
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(sound[query], own)), v) for v, own in sound.items() if v != query and len(own) == len(sound[query]))
        out += [(query, rank, v, -score) for rank, (score, v) in enumerate(scores[:k], 1)]
    return out


@pytest.fixture(scope="module")
def vectors(spark):
    draw = random.Random(3)
    rows = [(i, [float(draw.randint(-9, 9)) for _ in range(10)]) for i in range(300)]
    rows += [(300 + i, rows[17][1]) for i in range(90)]
    rows += [(500, None), (505, []), (510, [None] * 10), (515, [float("nan")] * 10), (520, [float("inf")] * 10), (525, [1.0, 2.0, 3.0]), (530, [4.0, 0.0, 1.0]), (535, [7.0]), (540, [0.0] * 10)]
    return spark.createDataFrame(rows, "vec_id long, vector array<double>").withColumn("score", F.lit("own"))


@pytest.mark.parametrize("k, block, query_block", [(5, 4096, 1024), (5, 40, 7), (1, 64, 64), (600, 100, 50)])
def test_equals_all_pairs(vectors, k, block, query_block):
    found = exact_top_k(vectors, F.col("vec_id") % 5 == 0, k, block, query_block)
    assert sorted(map(tuple, found.collect())) == brute_force(vectors.collect(), k)


def test_empty_table(vectors):
    assert exact_top_k(vectors.where(F.lit(False)), F.lit(True)).collect() == []


def test_scores_that_would_not_be_exact_raise(spark):
    big = spark.createDataFrame([(0, [2.0**40]), (1, [2.0**40])], "vec_id long, vector array<double>")
    with pytest.raises(Exception, match="would not be exact"):
        exact_top_k(big, F.lit(True)).collect()
