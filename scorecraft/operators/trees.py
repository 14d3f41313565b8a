"""Classification trees over binned inputs: growing one from its rows, and finding the leaves of rows.

Inputs are bin numbers below ``BINS``; a row goes left at a node if its bin there is at most the
node's ``cut``. All nodes of a level are split together, so the work is a few NumPy calls per
level, however many nodes it has.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Trees grow in Python workers; ship this code by value, so that executors need only NumPy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
#: A row is drawn at most so often into a bootstrap sample; more has a chance below 1e-13.
MOST_DRAWS = 15
#: ``feature`` is -1 for a leaf; the right child follows the ``left`` one. Counts are of drawn rows.
NODE = np.dtype([("feature", "i2"), ("cut", "u1"), ("left", "i4"), ("total", "i4"), ("positive", "i4")])


def leaves(total: np.ndarray, positive: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(total), NODE)
    nodes["feature"], nodes["total"], nodes["positive"] = -1, total, positive
    return nodes


def find_leaf(feature: np.ndarray, cut: np.ndarray, left: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The leaf that each row of ``x`` ends in."""
    at = np.zeros(len(x), np.int64)
    rows = np.arange(len(x)) if feature[0] >= 0 else np.empty(0, np.int64)
    while rows.size:
        node = at[rows]
        at[rows] = node = left[node] + (x[rows, feature[node]] > cut[node])
        rows = rows[feature[node] >= 0]
    return at


def _purity(total, positive):
    """Falls with the Gini impurity of the rows, weighted by their number."""
    return (positive * positive + (total - positive) * (total - positive)) / np.maximum(total, 1)


def _best_cuts(bins: np.ndarray, draws: np.ndarray, positive: np.ndarray, at: np.ndarray) -> tuple:
    """Per node its best cut of one input: purity (-1 if all rows share a bin), cut, and the counts to its left."""
    rows = np.sort(((at * BINS + bins) << 5) | (draws << 1) | positive)
    n = (rows >> 1) & MOST_DRAWS
    cell = rows >> 5
    last = np.flatnonzero(np.append(cell[1:] != cell[:-1], True))
    cell, total, good = cell[last], np.cumsum(n)[last], np.cumsum(n * (rows & 1))[last]
    node = cell // BINS
    end = np.flatnonzero(np.append(node[1:] != node[:-1], True))
    before = [np.concatenate([[0], c[end][:-1]]) for c in (total, good)]
    rest, rest_good = total[end][node] - total, good[end][node] - good
    total, good = total - before[0][node], good - before[1][node]
    purity = np.where(rest > 0, _purity(total.astype(float), good) + _purity(rest.astype(float), rest_good), -1.0)
    best = np.maximum.reduceat(purity, np.concatenate([[0], end[:-1] + 1]))
    hits = np.flatnonzero(purity == best[node])[::-1]
    pick = np.empty(len(end), np.int64)
    pick[node[hits]] = hits
    return best, cell[pick] % BINS, total[pick], good[pick]


def _best_splits(x, draws, positive, at, n_nodes: int, tried: int, rng) -> tuple:
    """Per node the best split among ``tried`` random inputs, or else the first other input that splits it."""
    order = rng.random((n_nodes, x.shape[1])).argsort(axis=1)
    purity = np.full(n_nodes, -1.0)
    feature, cut, total, good = (np.full(n_nodes, -1, np.int64) for _ in range(4))
    for turn in range(x.shape[1]):
        if turn >= tried:
            left_over = feature < 0
            rows = left_over[at]
            x, draws, positive, at = x[rows], draws[rows], positive[rows], at[rows]
            nodes = np.flatnonzero(left_over)
            if not nodes.size:
                break
            place = np.cumsum(left_over)[at] - 1
        else:
            nodes, place = np.arange(n_nodes), at
        found = _best_cuts(x[np.arange(len(x)), order[at, turn]], draws, positive, place)
        better = found[0] > purity[nodes]
        to = nodes[better]
        purity[to], cut[to], total[to], good[to] = (f[better] for f in found)
        feature[to] = order[to, turn]
    return feature, cut, total, good


def grow(x: np.ndarray, draws: np.ndarray, positive: np.ndarray, tried: int, rng) -> np.ndarray:
    """Grow a tree until every leaf holds one class or rows that no input tells apart.

    ``draws`` says how often each row is in the sample, at least once. The order of the rows
    does not matter.
    """
    draws, positive = draws.astype(np.int64), positive.astype(np.int64)
    at = np.zeros(len(x), np.int64)
    level = leaves([draws.sum()], [(draws * positive).sum()])
    levels, made = [level], 1
    while True:
        mixed = (level["positive"] > 0) & (level["positive"] < level["total"])
        rows = mixed[at]
        x, draws, positive, at = x[rows], draws[rows], positive[rows], (np.cumsum(mixed) - 1)[at[rows]]
        if not len(x):
            return np.concatenate(levels)
        feature, cut, total, good = _best_splits(x, draws, positive, at, int(mixed.sum()), tried, rng)
        split = feature >= 0
        parents = np.flatnonzero(mixed)[split]
        level["feature"][parents], level["cut"][parents] = feature[split], cut[split]
        level["left"][parents] = made + 2 * np.arange(len(parents))
        rows = split[at]
        x, draws, positive, at = x[rows], draws[rows], positive[rows], at[rows]
        at = 2 * (np.cumsum(split) - 1)[at] + (x[np.arange(len(x)), feature[at]] > cut[at])
        both = [np.stack([part[split], level[name][parents] - part[split]], axis=1).ravel() for part, name in ((total, "total"), (good, "positive"))]
        level = leaves(*both)
        levels.append(level)
        made += len(level)


def count_bins(x: np.ndarray, draws: np.ndarray, positive: np.ndarray, at: np.ndarray, n_nodes: int) -> np.ndarray:
    """Drawn rows by node, input, bin and class: what a split is chosen from, and can be added up."""
    counts = np.empty((x.shape[1], n_nodes * BINS * 2))
    for f in range(x.shape[1]):
        counts[f] = np.bincount((at * BINS + x[:, f]) * 2 + positive, draws, n_nodes * BINS * 2)
    return counts.reshape(x.shape[1], n_nodes, BINS, 2).swapaxes(0, 1).astype(np.int32)


def splits_of_counts(counts: np.ndarray, tried: int, rng) -> np.ndarray:
    """Per node (feature, cut, total, positive, total to the left, positive to the left); feature -1 if none splits it."""
    upto = counts.astype(np.int64).cumsum(axis=2)
    total, good = upto.sum(axis=3), upto[..., 1]
    rest, rest_good = total[..., -1:] - total, good[..., -1:] - good
    purity = np.where((total > 0) & (rest > 0), _purity(total.astype(float), good) + _purity(rest.astype(float), rest_good), -1.0)
    cut, best = purity.argmax(axis=2), purity.max(axis=2)
    turn = rng.random(best.shape).argsort(axis=1).argsort(axis=1)
    # untried inputs rank behind all tried ones that split the node, in their random order
    rank = np.where(best < 0, -np.inf, np.where(turn < tried, best, -1.0 - turn))
    feature = rank.argmax(axis=1)
    node = np.arange(len(counts))
    mixed = (good[:, 0, -1] > 0) & (good[:, 0, -1] < total[:, 0, -1])
    usable = mixed & (best[node, feature] >= 0)
    cut = cut[node, feature]
    return np.stack([np.where(usable, feature, -1), cut, total[:, 0, -1], good[:, 0, -1], total[node, feature, cut], good[node, feature, cut]], axis=1)
