"""Removal of passages that repeat across documents.

Every run of ``window`` words gets a Rabin-Karp hash; runs whose words also start in an
earlier document are counted together in Spark, and the runs found in a document merge
into maximal intervals, which are cut out.

Hashes of all runs would be many times the size of the texts. So a document first sends
only its anchors: the smallest hashed short gram within each run. Equal runs have equal
anchors, and one anchor stands for about 18 runs. Only runs whose anchor occurs in several
documents are hashed, counted and joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.staging import small_batches, staged
from scorecraft.llm.words import window_hashes, word_hashes

#: Words of the short grams that anchors are drawn from.
GRAM = 16


def anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes with the first and last window that each of them stands for."""
    gram = min(GRAM, window)
    grams = window_hashes(hashes, gram)
    views = np.lib.stride_tricks.sliding_window_view(grams, window - gram + 1)
    at = views.argmin(axis=1) + np.arange(len(views))
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return grams[at[first]], first, np.append(first[1:], len(at)) - 1


def _profiles(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        for batch in batches:
            keys, counts, found = [], [], []
            for text in batch.column("text").to_pylist():
                words = (text or b"").split()
                counts.append(len(words))
                keys.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest())
                found.append(anchors(word_hashes(text), window) if len(words) >= window else (none.view(np.uint64), none, none))
            ends = np.concatenate([[0], np.cumsum([len(f[0]) for f in found])]).astype(np.int32)
            hashes, first, last = (np.concatenate([f[k] for f in found]) for k in range(3))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(counts, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                    ["anchor", "first", "last"])),
            ], ["doc_id", "text_key", "n_words", "anchors"])

    return run


def _windows(window: int):
    """Hashes of the windows within the given ranges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, ranges in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), batch.column("ranges")):
                first, last = (ranges.values.field(k).to_numpy() for k in ("first", "last"))
                hashes = window_hashes(word_hashes(text), window)
                inside = np.zeros(len(hashes) + 1, np.int32)
                np.add.at(inside, first, 1)
                np.add.at(inside, last + 1, -1)
                at = np.flatnonzero(np.cumsum(inside)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[at].view(np.int64)), pa.array(np.full(len(at), doc)), pa.array(at.astype(np.int32))],
                    ["window", "doc_id", "start"])

    return run


def _cut(window: int):
    """Merge the repeated windows of each document into intervals and cut them out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, words_in, gone, spans = [], [], [], []
            for text, copy, starts in zip(batch.column("text").to_pylist(), batch.column("copy").to_pylist(), batch.column("starts")):
                words = (text or b"").split()
                edges = np.zeros(len(words) + 1, np.int32)
                if copy:
                    edges[0] = 1
                elif starts.is_valid:
                    at = starts.values.to_numpy()
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + window, -1)
                out = np.concatenate([[0], np.cumsum(edges)[:-1] > 0, [0]])
                turns = np.flatnonzero(np.diff(out))
                starts, ends = turns[::2].tolist(), turns[1::2].tolist()
                kept, at = [], 0
                for start, end in zip(starts, ends):
                    kept += words[at:start]
                    at = end
                texts.append(b" ".join(kept + words[at:]).decode("utf-8", "replace"))
                words_in.append(len(words))
                gone.append(int(out.sum()))
                spans.append([{"start": s, "end": e} for s, e in zip(starts, ends)])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(words_in, pa.int64()), pa.array(gone, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(texts, pa.string()),
            ], ["doc_id", "n_words", "n_removed", "removed", "kept_text"])

    return run


def cut_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Documents without the passages that an earlier document has.

    ``docs`` has doc_id (unique) and text. A word goes if it lies in a run of ``window``
    words that also starts, word for word, in a document with a smaller doc_id; runs are
    judged on the texts as given. Returns doc_id, n_words, n_removed, removed (the
    intervals of word positions, end exclusive) and kept_text, the remaining words joined
    by one space.

    Null texts and texts without words have no words and stay empty. Texts shorter than
    the window lose nothing, even if another is equal. Rows that share a doc_id do not
    remove words from each other. Rows without a doc_id lose nothing. Other columns are
    ignored. Runs are compared by 64-bit hashes.

    A text equal to an earlier one is cut whole without looking at its runs, so a large
    group of copies costs one row each.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    profiles = staged(texts.mapInArrow(
        _profiles(window),
        "doc_id long, text_key binary, n_words long, anchors array<struct<anchor:long,first:int,last:int>>"), "anchors")
    long_enough = profiles.where((F.col("n_words") >= window) & F.col("doc_id").isNotNull())
    originals = long_enough.groupBy("text_key").agg(F.min("doc_id").alias("original"))
    marked = long_enough.join(originals, "text_key").withColumn("copy", F.col("doc_id") > F.col("original"))
    copies = marked.where("copy").select("doc_id", "copy").distinct()

    places = marked.where("not copy").select("doc_id", F.inline("anchors"))
    shared = places.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    ranges = places.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    windows = staged(texts.join(ranges, "doc_id").mapInArrow(_windows(window), "window long, doc_id long, start int"), "windows")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    starts = windows.join(earliest, "window").where("doc_id > low").groupBy("doc_id").agg(F.collect_set("start").alias("starts"))

    changes = starts.join(copies, "doc_id", "full_outer")
    return texts.join(changes, "doc_id", "left").select("doc_id", "text", "copy", "starts").mapInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept_text string")
