"""The forest on made-up rows: whole trees, the same for any partitioning, with or without parts."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from scorecraft.operators.forest import ForestClassifier, ForestModel, binned, draws
from scorecraft.operators.trees import find_leaf


@pytest.fixture(scope="module")
def noisy(spark):
    """Labels that the inputs explain only in part, so that trees grow deep."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 5)).round(2)
    y = (x[:, 0] + rng.normal(size=3000) > 1).astype(float)
    return spark.createDataFrame([(f"C{i}", Vectors.dense(r.tolist()), float(v)) for i, (r, v) in enumerate(zip(x, y))], ["id", "features", "label"]).checkpoint()


def scores(model, rows):
    return {r.id: r.probability[1] for r in model.transform(rows).select("id", "probability").collect()}


@pytest.mark.parametrize("part_rows", [100, 2**16])
def test_trees_are_whole(spark, noisy, part_rows):
    """Every leaf holds one class or rows that share all ranges, and every drawn row is counted."""
    model = ForestClassifier(numTrees=4, partRows=part_rows).fit(noisy)
    rows = noisy.selectExpr("xxhash64(id) id", "features", "label").collect()
    x = binned(np.array([r.features.toArray() for r in rows]), model.getOrDefault(model.cuts))
    y, ids = np.array([r.label for r in rows]), np.array([r.id for r in rows])
    for t, tree in enumerate(model.trees()):
        times, at = draws(ids, t, 42), find_leaf(tree["feature"], tree["cut"], tree["left"], x)
        leaf = tree["feature"] < 0
        assert (np.bincount(at, times, len(tree))[leaf] == tree["total"][leaf]).all() and tree["total"][0] == times.sum()
        assert (np.bincount(at, times * y, len(tree))[leaf] == tree["positive"][leaf]).all()
        mixed = np.flatnonzero(leaf & (tree["positive"] > 0) & (tree["positive"] < tree["total"]))
        assert all(len(np.unique(x[(at == node) & (times > 0)], axis=0)) == 1 for node in mixed)


def test_same_seed_gives_the_same_forest(spark, noisy, tmp_path):
    model = ForestClassifier(numTrees=10, partRows=500).fit(noisy)
    found = scores(model, noisy)
    assert scores(ForestClassifier(numTrees=10, partRows=500).fit(noisy.repartition(3)), noisy) == found
    model.write().overwrite().save(f"{tmp_path}/forest")
    assert scores(ForestModel.load(f"{tmp_path}/forest"), noisy) == found
    assert len(set(found.values())) > 5 and all(0 <= p <= 1 for p in found.values())
