"""Exact highest inner products of query vectors against all vectors, by uniform thresholds.

The components of the vectors are split into slices. Each slice alone gives a local score,
and a pair's score is the sum over its slices. Three phases find the best candidates of
each query without ranking all sums:

1. Every block of vectors lists its best local scores of each slice and resolves those few
   candidates. The k-th best score found is a cutoff that the true k-th best cannot miss.
2. A candidate that reaches the cutoff must reach an equal part of it in some slice. Each
   block collects the entries that do.
3. The scores of the collected entries are resolved exactly, and the best k stay.

Queries and vectors meet in blocks: both are packed into matrices, and a pair of blocks is
a few matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.llm.staging import staged

SLICES = 4
#: Scores beyond this cannot be summed exactly in floating point.
EXACT = 2.0**53


def _local_scores(row: dict) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Ids of queries and vectors, and a matrix of local scores for each slice."""
    ids, queries = row["ids"], row["query_ids"]
    a = np.frombuffer(row["queries"], np.float64).reshape(len(queries), -1)
    b = np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1)
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) >= EXACT:
        raise ValueError("inner products of these vectors exceed 2**53 and would not be exact")
    own = np.asarray(queries)[:, None] == np.asarray(ids)
    parts = [x @ y.T for x, y in zip(np.array_split(a, SLICES, axis=1), np.array_split(b, SLICES, axis=1))]
    parts[0][own] = -np.inf
    return np.asarray(queries), np.asarray(ids), parts


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {c: (v.values.to_numpy() if isinstance(v, pa.ListScalar) else v.as_py()) for c in batch.schema.names for v in [batch.column(c)[i]]}


def _first_scores(k: int):
    """Phase 1: exact scores of the candidates that lead some slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _pairs(batches):
            queries, ids, parts = _local_scores(row)
            top = min(k, len(ids))
            leaders = np.concatenate([np.argpartition(-p, top - 1, axis=1)[:, :top] for p in parts], axis=1)
            leaders.sort(axis=1)
            scores = sum(np.take_along_axis(p, leaders, axis=1) for p in parts)
            scores[:, 1:][leaders[:, 1:] == leaders[:, :-1]] = -np.inf
            scores = -np.sort(-scores, axis=1)[:, :top]
            real = np.isfinite(scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(queries, real.sum(axis=1))), pa.array(scores[real].astype(np.int64))], ["query_id", "score"])

    return run


def _collected(k: int):
    """Phases 2 and 3: entries with their part of the cutoff in some slice, resolved; the best k of the block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _pairs(batches):
            queries, ids, parts = _local_scores(row)
            cutoff = np.asarray(row["cutoffs"], np.float64)
            enough = np.zeros(parts[0].shape, bool)
            for part in parts:
                enough |= part >= (cutoff / SLICES)[:, None]
            q, c = np.nonzero(enough)
            scores = sum(part[q, c] for part in parts)
            kept = (scores >= cutoff[q]) & np.isfinite(scores)
            q, c, scores = q[kept], c[kept], scores[kept]
            order = np.lexsort((ids[c], -scores, q))
            q, c, scores = q[order], c[order], scores[order]
            best = np.arange(len(q)) - np.searchsorted(q, q) < k
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries[q[best]]), pa.array(ids[c[best]]), pa.array(scores[best].astype(np.int64))], ["query_id", "vec_id", "score"])

    return run


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of about ``rows`` vectors of equal length: an array of ids and a matrix as bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            ids = [m.values.field("vec_id") for m in members]
            matrices = [m.values.field("vector").flatten().to_numpy().tobytes() for m in members]
            yield pa.RecordBatch.from_arrays(
                [batch.column("length"), pa.array([i.to_pylist() for i in ids], pa.list_(pa.int64())), pa.array(matrices, pa.binary())],
                ["length", "ids", "vectors"])

    blocks = vectors.groupBy("length").agg(F.ceil(F.count("*") / rows).alias("blocks"))
    return (vectors.join(blocks, "length").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
            .groupBy("length", "block").agg(F.collect_list(F.struct("vec_id", "vector")).alias("members"))
            .select("length", "members").mapInArrow(pack, "length int, ids array<long>, vectors binary"))


def _met(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every block of queries beside every block of vectors of the same length, dealt evenly."""
    return queries.join(candidates, "length").repartition(F.xxhash64("ids", "query_ids"))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, block: int = 4096, query_block: int = 1024) -> DataFrame:
    """The k highest inner products of every query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id (unique) and vector (array of whole-valued doubles); ``is_query``
    picks the queries among its rows. A query is no candidate of its own; ties go to the
    smaller vec_id; a query with fewer than k candidates gets all of them.

    Rows whose id or vector is null, whose vector is empty or has a component that is null
    or not finite take no part. Only vectors of equal length are compared. Inner products
    beyond 2**53 raise an error, as they could not be exact. Other columns are ignored.
    """
    sound = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    clean = vectors.where(sound).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>").alias("vector"),
                                        F.size("vector").alias("length"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    candidates = staged(_packed(clean, block), "vector-blocks")
    queries = staged(_packed(clean.where("asks"), query_block).select(
        "length", F.xxhash64("ids").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), "query-blocks")

    first = _met(queries, candidates).mapInArrow(_first_scores(k), "query_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"))
    cutoffs = first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select(
        "query_id", F.col("score").cast("double").alias("cutoff"))
    aligned = (queries.select("query_block", F.posexplode("query_ids").alias("at", "query_id")).join(cutoffs, "query_id", "left")
               .groupBy("query_block").agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("cutoff", F.lit(float("-inf"))).alias("cutoff")))).alias("c"))
               .select("query_block", F.col("c.cutoff").alias("cutoffs")))
    informed = staged(queries.join(aligned, "query_block"), "query-cutoffs")

    collected = _met(informed, candidates).mapInArrow(_collected(k), "query_id long, vec_id long, score long")
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return collected.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
