"""A random forest whose trees grow without a depth limit, in tasks that each hold part of a tree's rows.

Where inputs do not fully explain the labels, a tree grows until nearly every row of the rarer
class has a leaf of its own, so the nodes grow with the table. They are therefore grown where
their rows are:

- nodes with more than ``part_rows`` rows are split level by level, from counts that all
  partitions add up (``count_bins``); only the chosen splits reach the driver;
- the rows of every smaller node are gathered in one task, which grows the rest of the tree below it.

Bootstrap draws and the inputs tried at a node depend on the row's id, the tree and the seed
alone, so the same seed gives the same forest however the rows are partitioned. Inputs are cut
into at most 32 ranges, at quantiles of about 10,000 rows.

The nodes are a table: a row per part of a tree. Scoring ships them to the tasks with 7 bytes a node.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.operators.trees import BINS, MOST_DRAWS, NODE, count_bins, find_leaf, grow, leaves, splits_of_counts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows that the input ranges are taken from, about.
RANGE_ROWS = 10_000
#: What scoring needs of a node; for a leaf, ``left`` holds the bits of its class share as a float.
SHIPPED = np.dtype([("feature", "i2"), ("cut", "u1"), ("left", "i4")])
_DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(MOST_DRAWS)])


def draws(ids: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is in the tree's bootstrap sample: once on average, Poisson distributed."""
    x = ids.astype(np.uint64) + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_DRAWS, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53, side="right")


def binned(x: np.ndarray, cuts: list[list[float]]) -> np.ndarray:
    return np.stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)], axis=1).astype(np.uint8)


def _range_ends(x: np.ndarray) -> list[float]:
    """Up to 31 values that cut a column into ranges with about as many rows each."""
    values = np.unique(x)
    if len(values) > BINS:
        values = np.unique(np.quantile(x, np.arange(1, BINS) / BINS, method="lower"))
        return [float(v) for v in values]
    return [float(v) for v in (values[1:] + values[:-1]) / 2]


class _ForestParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "vector of inputs", typeConverter=TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "class, 0 or 1", typeConverter=TypeConverters.toString)
    idCol = Param(Params._dummy(), "idCol", "column that tells rows apart", typeConverter=TypeConverters.toString)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", typeConverter=TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "random seed", typeConverter=TypeConverters.toInt)
    partRows = Param(Params._dummy(), "partRows", "rows of a node from which on one task grows all below it", typeConverter=TypeConverters.toInt)
    cuts = Param(Params._dummy(), "cuts", "fitted range ends per input")

    def __init__(self):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", idCol="id", numTrees=100, seed=42, partRows=2**16)


class ForestClassifier(Estimator, _ForestParams, DefaultParamsReadable, DefaultParamsWritable):
    """Gini trees on bootstrap samples; each split is the best of sqrt(inputs) random inputs."""

    @keyword_only
    def __init__(self, featuresCol=None, labelCol=None, idCol=None, numTrees=None, seed=None, partRows=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "ForestModel":
        features, label, key, n_trees, seed, part_rows = (self.getOrDefault(p) for p in (
            self.featuresCol, self.labelCol, self.idCol, self.numTrees, self.seed, self.partRows))
        rows = dataset.select(F.xxhash64(key).alias("id"), vector_to_array(features).alias("x"), F.col(label).cast("int").alias("y"))
        n, n_positive = rows.agg(F.count("*"), F.sum("y")).first()
        if not n:
            raise ValueError("a forest needs at least one row")
        some = rows.where(F.pmod("id", F.lit(max(1, n // RANGE_ROWS))) == 0).select("x").toPandas()["x"]
        some = some if len(some) else rows.select("x").limit(1).toPandas()["x"]
        cuts = [_range_ends(column) for column in np.vstack(some.to_numpy()).T]
        tried = max(1, math.ceil(math.sqrt(len(cuts))))
        tops = {t: leaves([n], [n_positive]) for t in range(n_trees)}
        large = {t: [0] for t in tops} if n > part_rows else {}
        pure: dict[int, list[int]] = {t: [] for t in tops}

        def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
            """Per tree the drawn rows of a partition, and the node of the tree's top that each is in."""
            parts = [(b["id"].to_numpy(), binned(np.vstack(b["x"].to_numpy()), cuts), b["y"].to_numpy()) for b in batches if len(b)]
            if parts:
                ids, x, y = (np.concatenate(p) for p in zip(*parts))
                for tree, top in tops.items():
                    times = draws(ids, tree, seed)
                    drawn = np.flatnonzero(times)
                    yield tree, x[drawn], times[drawn], y[drawn], find_leaf(top["feature"], top["cut"], top["left"], x[drawn])

        def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for tree, x, times, y, at in sampled(batches):
                if tree in large:
                    place = np.full(len(tops[tree]), -1)
                    place[large[tree]] = np.arange(len(large[tree]))
                    r = np.flatnonzero(place[at] >= 0)
                    yield pd.DataFrame({"tree": [tree], "counts": [count_bins(x[r], times[r], y[r], place[at[r]], len(large[tree])).tobytes()]})

        def chosen(group: pd.DataFrame) -> pd.DataFrame:
            tree = int(group["tree"].iloc[0])
            counts = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in group["counts"]).reshape(-1, len(cuts), BINS, 2)
            found = splits_of_counts(counts, tried, np.random.default_rng([seed, tree, len(tops[tree])]))
            return pd.DataFrame(np.column_stack([np.full(len(found), tree), large[tree], found]), columns=split_columns)

        split_columns = ["tree", "node", "feature", "cut", "total", "positive", "left_total", "left_positive"]

        while large:
            splits = rows.mapInPandas(counted, "tree int, counts binary").groupBy("tree").applyInPandas(chosen, ", ".join(f"{c} long" for c in split_columns))
            after: dict[int, list[int]] = {}
            for tree, node, feature, cut, total, good, left, left_good in sorted(map(tuple, splits.collect())):
                top = tops[tree]
                top["total"][node], top["positive"][node] = total, good
                if feature < 0:
                    pure[tree].append(node)
                    continue
                top["feature"][node], top["cut"][node], top["left"][node] = feature, cut, len(top)
                after.setdefault(tree, []).extend(len(top) + i for i, size in enumerate((left, total - left)) if size > part_rows)
                tops[tree] = np.concatenate([top, leaves([left, total - left], [left_good, good - left_good])])
            large = after

        def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for tree, x, times, y, at in sampled(batches):
                packed = np.column_stack([x, times * 2 + y]).astype(np.uint8)
                order = np.argsort(at, kind="stable")
                found, first = np.unique(at[order], return_index=True)
                parts = [(int(node), p.tobytes()) for node, p in zip(found, np.split(packed[order], first[1:])) if node not in pure[tree]]
                yield pd.DataFrame({"tree": tree, "node": [p[0] for p in parts], "drawn": [p[1] for p in parts]})

        def grown(group: pd.DataFrame) -> pd.DataFrame:
            tree, node = int(group["tree"].iloc[0]), int(group["node"].iloc[0])
            packed = np.frombuffer(b"".join(group["drawn"]), np.uint8).reshape(-1, len(cuts) + 1)
            nodes = grow(packed[:, :-1], packed[:, -1] >> 1, packed[:, -1] & 1, tried, np.random.default_rng([seed, tree, node]))
            return pd.DataFrame({"tree": [tree], "node": [node], "nodes": [nodes.tobytes()]})

        ends = sum(int((top["feature"] < 0).sum()) for top in tops.values())
        parts = rows.mapInPandas(dealt, "tree int, node int, drawn binary").repartition(min(ends, 2_000), "tree", "node") \
            .groupBy("tree", "node").applyInPandas(grown, "tree int, node int, nodes binary")
        upper = dataset.sparkSession.createDataFrame([(t, -1, bytearray(top.tobytes())) for t, top in tops.items()], parts.schema)
        return self._copyValues(ForestModel(parts.unionByName(upper).checkpoint(eager=True))._set(cuts=cuts))


def shipped(nodes: np.ndarray) -> np.ndarray:
    out = np.zeros(len(nodes), SHIPPED)
    share = (nodes["positive"] / nodes["total"]).astype(np.float32).view(np.int32)
    out["feature"], out["cut"], out["left"] = nodes["feature"], nodes["cut"], np.where(nodes["feature"] < 0, share, nodes["left"])
    return out


def joined(parts: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """One tree from its top (node -1) and the parts that take the place of the top's leaves."""
    (_, top), *below = sorted(parts, key=lambda p: p[0])
    pieces, size = [top.copy()], len(top)
    for node, part in below:
        part = part.copy()
        part["left"][part["feature"] >= 0] += size - 1
        pieces[0][node] = part[0]
        pieces.append(part[1:])
        size += len(part) - 1
    return np.concatenate(pieces)


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.nodes.write.parquet(f"{path}/nodes")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> "ForestModel":
        model = super().load(path)
        model.nodes = self.sparkSession.read.parquet(f"{path}/nodes")
        return model


class ForestModel(Model, _ForestParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability``: the mean over all trees of the class shares in a row's leaf.

    ``nodes`` has a row per part of a tree: the tree, the node of the tree's top that it takes the
    place of (-1 for the top itself), and its nodes as an array of type ``trees.NODE``.
    """

    def __init__(self, nodes: DataFrame | None = None):
        super().__init__()
        self.nodes = nodes
        self._sent: list = []

    def write(self) -> _ForestWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> _ForestReader:
        return _ForestReader(cls)

    def _gathered(self, nodes: DataFrame, kind: np.dtype) -> list[np.ndarray]:
        found: dict[int, list] = {}
        for row in nodes.collect():
            found.setdefault(row.tree, []).append((row.node, np.frombuffer(row.nodes, kind)))
        return [joined(found.pop(t)) for t in sorted(found)]

    def trees(self) -> list[np.ndarray]:
        """All trees with the counts of their nodes."""
        return self._gathered(self.nodes, NODE)

    def _broadcast(self):
        """The trees as scoring needs them, sent out once per model."""
        if not self._sent:
            def light(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                for b in batches:
                    yield b.assign(nodes=[shipped(np.frombuffer(n, NODE)).tobytes() for n in b["nodes"]])

            trees = self._gathered(self.nodes.mapInPandas(light, self.nodes.schema), SHIPPED)
            columns = [tuple(np.ascontiguousarray(tree[c]) for c in SHIPPED.names) for tree in trees]
            self._sent.append(self.nodes.sparkSession.sparkContext.broadcast(columns))
        return self._sent[0]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, cuts = self._broadcast(), self.getOrDefault(self.cuts)

        @F.pandas_udf("double")
        def share(x: pd.Series) -> pd.Series:
            if x.empty:
                return pd.Series([], dtype=float)
            rows, total = binned(np.vstack(x.to_numpy()), cuts), np.zeros(len(x))
            for feature, cut, left in trees.value:
                total += left.view(np.float32)[find_leaf(feature, cut, left, rows)]
            return pd.Series(total / len(trees.value))

        p = share(vector_to_array(self.getOrDefault(self.featuresCol)))
        return dataset.withColumn("probability", array_to_vector(F.array(1 - p, p)))
