"""Near-duplicate documents by a chosen-path join on word n-grams.

Two documents are linked if the Jaccard similarity of their sets of word n-grams reaches
the threshold. Comparing all pairs is out of the question, so the join splits the
documents again and again on tokens they share: each node of a random tree draws one or
two coordinates of a min-hash sketch, and documents with the same token there go down the
same branch. Similar documents keep meeting, others part. Buckets that are small enough
are compared outright, and whole runs are repeated until a linked pair has been compared
with the wanted probability. Groups found that way are then checked exactly, on whole
n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.components import connected_components
from scorecraft.llm.staging import small_batches, staged
from scorecraft.llm.words import mixed, window_hashes, word_hashes

#: Coordinates of a sketch.
WIDTH = 64
#: A node draws a second coordinate once in so many times.
SECOND = 4
#: n-grams or documents of one block when a large group is checked exactly.
BLOCK_NGRAMS, BLOCK_DOCS = 1 << 20, 1024
#: Sketches of one block in buckets that no branch can split.
BLOCK_SKETCHES = 4096


def ngram_set(text: bytes | None, ngram: int) -> np.ndarray:
    """Distinct hashed word n-grams; a text of fewer words counts as one n-gram."""
    hashes = word_hashes(text)
    return np.unique(window_hashes(hashes, min(ngram, len(hashes)))) if len(hashes) else hashes


def _sketches(ngram: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.random.default_rng(seed).integers(0, 2**63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            keys, sizes = np.zeros((2, len(texts)), np.uint64), np.zeros(len(texts), np.int32)
            lows = np.zeros((len(texts), WIDTH), np.uint16)
            for i, text in enumerate(texts):
                grams = ngram_set(text, ngram)
                sizes[i] = len(grams)
                if not len(grams):
                    continue
                keys[0, i], keys[1, i] = grams.sum(), mixed(grams + np.uint64(1)).sum()
                lows[i] = np.min([
                    (part[:, None] * factors).min(axis=0)
                    for part in np.split(grams, range(4096, len(grams), 4096))], axis=0) >> np.uint64(16) & np.uint64(0xFFFF)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                pa.array(sizes),
                pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * WIDTH, pa.array(lows.ravel().view(np.int16))),
            ], ["doc_id", "key_1", "key_2", "n_ngrams", "sketch"])

    return run


def met(depth: int, similarity: float) -> float:
    """Probability that a pair of this similarity still shares a branch at a depth."""
    p = 1.0
    for _ in range(depth):
        q = 1 - similarity * p
        p = 1 - ((1 - 1 / SECOND) * q + q * q / SECOND)
    return p


def runs_needed(depth: int, similarity: float, recall: float) -> int:
    return math.ceil(math.log(1 - recall) / math.log(1 - met(depth, similarity)))


def _branches(frontier: DataFrame) -> DataFrame:
    """One row for each branch that a document takes out of a node."""
    draw = lambda k: F.pmod(F.xxhash64("node", F.lit(k)), F.lit(WIDTH)).cast("int")
    second = F.when(F.pmod(F.xxhash64("node", F.lit(2)), F.lit(SECOND)) == 0, draw(3)).otherwise(draw(1))
    return frontier.withColumn("at", F.explode(F.array_distinct(F.array(draw(1), second)))).select(
        F.xxhash64("node", "at", F.get("sketch", F.col("at"))).alias("node"), "rep")


def _alike(least: float):
    """Within each bucket, link the documents whose sketches agree in enough coordinates.

    Each document found is compared with those not found yet, so a bucket of near copies
    takes little more than one pass.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column("members"):
                reps = members.values.field("rep").to_numpy()
                low = members.values.field("sketch").flatten().to_numpy().reshape(-1, WIDTH)
                left = np.argsort(reps)
                while len(left):
                    root, found, left = reps[left[0]], [left[0]], left[1:]
                    while found and len(left):
                        near = (low[left] == low[found.pop()]).sum(axis=1) >= least * WIDTH
                        found += (new := left[near]).tolist()
                        left = left[~near]
                        a.append(reps[new])
                        b.append(np.full(len(new), root))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x) if x else np.empty(0, np.int64), pa.int64()) for x in (a, b)], ["a", "b"])

    return run


def _dealt(rows: DataFrame, blocks) -> DataFrame:
    """Deal the members of each group into blocks, and send each to every pair of blocks it is in."""
    return rows.withColumn("n", blocks).withColumn("own", F.pmod(F.xxhash64("rep"), F.col("n")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("n") - 1).cast("int")))) \
        .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))


def _candidates(sketches: DataFrame, threshold: float, recall: float, limit: int, depth: int, seed: int) -> DataFrame:
    """Edges (a, b) that connect all documents whose sketches look similar.

    All runs go down their trees together. Whatever is still crowded at the last level is
    compared in large blocks.
    """
    roots = F.array(*[F.xxhash64(F.lit(seed), F.lit(k)) for k in range(runs_needed(depth, threshold, recall))])
    frontier, edges = sketches.withColumn("node", F.explode(roots)), None
    for level in range(1, depth + 1):
        branches = _branches(frontier)
        sizes = branches.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        nodes = staged(branches.join(sizes, "node").join(sketches.hint("merge"), "rep"), "buckets")
        block = BLOCK_SKETCHES if level == depth else limit
        small = nodes if level == depth else nodes.where(F.col("size") <= limit)
        buckets = _dealt(small, F.ceil(F.col("size") / block)).groupBy("node", "i", "j").agg(F.collect_list(F.struct("rep", "sketch")).alias("members"))
        found = staged(buckets.select("members").mapInArrow(_alike(threshold - 0.2), "a long, b long").distinct(), "candidates")
        edges = found if edges is None else edges.unionByName(found)
        frontier = nodes.where(F.col("size") > limit)
        if frontier.isEmpty():
            break
        sketches = staged(frontier.select("rep", "sketch").dropDuplicates(["rep"]), "crowded")
    return edges


def _checked(ngram: int, threshold: float):
    """Exact similarities within a block or between two; links are counted once for each pair."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("rep").sort_values("rep")
        reps, copies, own = (rows[c].to_numpy() for c in ("rep", "copies", "own"))
        sets = [ngram_set(text, ngram) for text in rows["text"]]
        sizes = np.array([len(s) for s in sets])
        _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        shared = count[token] > 1
        token, owner = (np.cumsum(count > 1) - 1)[token[shared]], owner[shared]
        order = np.argsort(token, kind="stable")
        token, owner = token[order], owner[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
            part = slice(*np.searchsorted(token, [start, start + 4096]))
            grid = np.zeros((len(sets), 4096), np.float32)
            grid[owner[part], token[part] - start] = 1
            common += grid @ grid.T
        near = common / np.maximum(sizes[:, None] + sizes - common.astype(np.float64), 1) >= threshold
        np.fill_diagonal(near, False)
        if key[1] != key[2]:
            near &= own[:, None] != own
        label = np.arange(len(reps))
        while True:
            lower = np.minimum(label, np.where(near, label, len(reps)).min(axis=1))
            if (lower == label).all():
                break
            label = lower
        return pd.DataFrame({"rep": reps, "links": near @ copies, "root": reps[label]})

    return run


def ngram_jaccard_join(docs: DataFrame, ngram: int = 5, threshold: float = 0.8, recall: float = 0.999,
                       bucket: int = 256, depth: int = 4, seed: int = 7) -> DataFrame:
    """Class and number of links of every document: doc_id, class_id, n_links.

    ``docs`` has doc_id (unique) and text. Two documents are linked if their sets of word
    n-grams have a Jaccard similarity of ``threshold`` or more. Documents connected by
    links form a class, named by its smallest doc_id; n_links counts the linked documents,
    copies included. ``recall`` is the probability of finding a pair at the threshold;
    more similar pairs are found almost surely.

    Texts of fewer than ``ngram`` words count as one n-gram. Null texts and texts without
    words have no links and form a class of their own. A row that repeats another counts
    as a copy of it. No rows in, no rows out. Other columns are ignored.

    Equal sets are reduced to one representative before anything else, so copies cost
    one row each. A large group of different but similar texts is compared in blocks,
    spread over the cluster.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    profiles = staged(texts.mapInArrow(
        _sketches(ngram, seed), "doc_id long, key_1 long, key_2 long, n_ngrams int, sketch array<short>"), "sketches")
    worded = profiles.where("n_ngrams > 0 and doc_id is not null")
    keys = ["key_1", "key_2", "n_ngrams"]
    sets = staged(worded.groupBy(*keys).agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")), "sets")
    sketches = staged(worded.join(sets.select(F.col("rep").alias("doc_id")).hint("merge"), "doc_id", "left_semi")
                      .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("rep"), "sketch"), "representatives")

    groups = connected_components(_candidates(sketches, threshold, recall, bucket, depth, seed))
    members = staged(groups.join(sets, groups.node == sets.rep).select("component", "rep", "copies", "n_ngrams"), "groups")
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.sum("n_ngrams") / BLOCK_NGRAMS), F.ceil(F.count("*") / BLOCK_DOCS)).alias("blocks"))
    pairs = _dealt(members.join(blocks, "component").hint("merge").join(texts, F.col("rep") == F.col("doc_id")), F.col("blocks"))
    checked = staged(pairs.select("component", "i", "j", "own", "rep", "copies", "text").groupBy("component", "i", "j")
                     .applyInPandas(_checked(ngram, threshold), "rep long, links long, root long"), "links")

    classes = connected_components(checked.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = checked.groupBy("rep").agg(F.sum("links").alias("links"))
    named = sets.join(links, "rep", "left").join(classes, F.col("rep") == F.col("node"), "left").select(
        *keys, F.coalesce("component", "rep").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return profiles.select("doc_id", *keys).join(named, keys, "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def without_near_copies(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest doc_id."""
    kept = ngram_jaccard_join(docs, **settings).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")
