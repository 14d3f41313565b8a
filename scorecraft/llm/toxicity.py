"""A toxicity classifier that does not mind who is spoken of.

A logistic regression on words and word beginnings learns from labelled documents. Where
such a document names a group of people, a second version of it names another group, and
the fit is penalised by the square of the difference between the two scores. So the mere
mention of a group cannot become a sign of toxicity, whatever the labels suggest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.staging import small_batches, staged

#: Terms that name groups of people; any may stand in for another of its line.
IDENTITY_TERMS = [
    "christian muslim jewish hindu buddhist atheist catholic protestant",
    "christians muslims jews hindus buddhists atheists catholics protestants",
    "black white asian latino african european arab indigenous",
    "gay lesbian straight bisexual transgender queer heterosexual homosexual",
    "man woman", "men women", "boy girl", "male female", "he she", "his her",
    "american mexican chinese indian russian german french spanish turkish polish",
    "immigrant citizen refugee native", "immigrants citizens refugees natives",
    "disabled blind deaf healthy", "old young",
]
#: Each term and the next of its line, the last followed by the first.
SWAPS = {a.encode(): b.encode() for line in IDENTITY_TERMS for terms in [line.split()] for a, b in zip(terms, terms[1:] + terms[:1])}
#: ASCII letters in lower case, other ASCII signs but digits as white space.
FOLDED = bytes(b if b > 127 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
BEGINNINGS = (4, 6)


def features(words: set[bytes]) -> set[bytes]:
    """Words and the beginnings of longer ones, which stand for all forms of a stem."""
    found = set(words)
    for n in BEGINNINGS:
        found.update([w[:n] + b"*" for w in words if len(w) > n])
    return found


def _words(text: bytes | None) -> set[bytes]:
    return set((text or b"").translate(FOLDED).split())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other documents with each feature, in parts that bound the worker's memory."""
    counts = Counter(), Counter()

    def part() -> pa.RecordBatch:
        names = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(names, pa.binary()), *[pa.array([c[name] for name in names], pa.int64()) for c in (counts[1], counts[0])]]
        for c in counts:
            c.clear()
        return pa.RecordBatch.from_arrays(columns, ["feature", "toxic", "clean"])

    for batch in batches:
        for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
            counts[toxic].update(features(_words(text)))
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield part()
    yield part()


def _dense(places: pa.ListArray, width: int) -> np.ndarray:
    """A row of zeros and ones for each list of places."""
    x = np.zeros((len(places), width), np.float32)
    x[np.repeat(np.arange(len(places)), places.value_lengths().to_numpy()), places.flatten().to_numpy()] = 1
    return x


def _summed(examples: DataFrame, numbers: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``numbers`` over all batches. Only sums travel."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += numbers(batch)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = examples.mapInArrow(run, "total binary").rdd.map(lambda r: np.frombuffer(r.total))
    return parts.treeAggregate(np.zeros(size), np.add, np.add)


def _log_loss(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Log loss of the rows at ``w``, then its gradient and its second derivatives."""
    z = x @ w
    p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
    scaled = x * np.sqrt(p * (1 - p)).astype(x.dtype)[:, None]
    return np.concatenate([[np.logaddexp(0, z).sum() - y @ z], (p - y) @ x, (scaled.T @ scaled).ravel()])


def _minimum(log_loss: Callable[[np.ndarray], np.ndarray], penalty: np.ndarray) -> np.ndarray:
    """Newton steps to the weights with the least log loss plus w @ penalty @ w / 2."""
    n = len(penalty)

    def at(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = log_loss(w)
        return sums[0] + w @ penalty @ w / 2, sums[1:n + 1] + penalty @ w, sums[n + 1:].reshape(n, n) + penalty

    w = np.zeros(n)
    loss, gradient, curvature = at(w)
    for _ in range(100):
        step = np.linalg.solve(curvature, gradient)
        while np.abs(step).max() >= 1e-6:
            there = at(w - step)
            if there[0] <= loss + 1e-12 * abs(loss):
                break
            step /= 2
        else:
            return w - step
        w, (loss, gradient, curvature) = w - step, there
    raise RuntimeError("the toxicity classifier did not settle in 100 Newton steps")


def _penalty(pulls: np.ndarray, ridge: float, fairness: float) -> np.ndarray:
    """``pulls`` is differences.T @ differences; the last weight is the intercept."""
    return np.diag([ridge] * (len(pulls) - 1) + [1e-3]) + fairness * pulls


def fit_weights(x: np.ndarray, y: np.ndarray, differences: np.ndarray, ridge: float, fairness: float) -> np.ndarray:
    """Logistic regression on rows in memory; the last weight is the intercept.

    Minimises the log loss plus ridge * |w|^2 / 2 plus fairness * sum((differences @ w)^2) / 2.
    """
    x = np.column_stack([x, np.ones(len(x))])
    pulls = np.pad(differences.T @ differences, (0, 1))
    return _minimum(lambda w: _log_loss(x, y, w), _penalty(pulls, ridge, fairness))


def fit_toxicity(labelled: DataFrame, n_features: int = 400, ridge: float = 0.3, fairness: float = 10.0) -> dict[bytes, float]:
    """Weights by feature, b"" for the intercept, from documents with text and toxic (0 or 1).

    All rows given take part, however many: the fit is that of ``fit_weights``, with its sums
    added up where the rows are. Features are the ``n_features`` whose shares among toxic and
    other documents differ most, and all of ``IDENTITY_TERMS``. Null labels are left out.
    With no labels, every text scores one half.
    """
    small_batches(labelled.sparkSession)
    texts = staged(labelled.where("toxic is not null").select(F.col("text").cast("binary").alias("text"), F.col("toxic").cast("int").alias("toxic")), "toxicity-texts")
    counts = texts.mapInArrow(_counted, "feature binary, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    sizes = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    p, q = F.col("toxic") / toxic, F.col("clean") / clean
    contrast = (p - q) * F.log((p + 1 / toxic) / (q + 1 / clean))
    chosen = [bytes(r.feature) for r in counts.orderBy(F.desc(contrast), "feature").limit(n_features).collect()]
    names = [*sorted({*chosen, *features(set(SWAPS))}), b""]
    place = {name: i for i, name in enumerate(names)}
    width = len(names)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Places of the known features of each document, and of its version with other groups."""
        for batch in batches:
            own, swapped = [], []
            for text in batch.column("text").to_pylist():
                words = _words(text)
                own.append([place[f] for f in place.keys() & features(words)] + [width - 1])
                other = {SWAPS.get(w, w) for w in words}
                swapped.append(own[-1] if other == words else [place[f] for f in place.keys() & features(other)] + [width - 1])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(own, kind), pa.array(swapped, kind)], ["toxic", "own", "swapped"])

    def pulls(batch: pa.RecordBatch) -> np.ndarray:
        differences = _dense(batch.column("own"), width) - _dense(batch.column("swapped"), width)
        return (differences.T @ differences).ravel()

    examples = staged(texts.mapInArrow(placed, "toxic int, own array<int>, swapped array<int>"), "toxicity-examples")
    penalty = _penalty(_summed(examples.where("own <> swapped"), pulls, width * width).reshape(width, width), ridge, fairness)
    rows = examples.select("toxic", "own")
    log_loss = lambda w: _summed(rows, lambda b: _log_loss(_dense(b.column("own"), width), b.column("toxic").to_numpy(), w), 1 + width + width * width)
    return {name: float(v) for name, v in zip(names, _minimum(log_loss, penalty)) if v or not name}


def score_toxicity(docs: DataFrame, weights: dict[bytes, float]) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text. Null and empty texts get the intercept's score."""
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [weights[b""] + sum(sorted(weights[f] for f in weights.keys() & features(_words(text)) if f))
                    for text in batch.column("text").to_pylist()]
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, score double")


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [b" ".join(sorted(_words(text))) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "text"])


def labelled_documents(docs: DataFrame, labels: DataFrame, sample: int | None = None, seed: int = 3) -> DataFrame:
    """The words of all documents with labels, or of ``sample`` of them, drawn by a seeded hash of doc_id.

    A text's distinct words are all that the classifier learns from, so no more of it is shuffled.
    """
    small_batches(docs.sparkSession)
    known = labels.where("toxic is not null").select(F.col("doc_id").cast("long"), "toxic")
    if sample is not None:
        known = known.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "toxic").limit(sample)
    words = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(_distinct_words, "doc_id long, text binary")
    return words.join(known.hint("merge"), "doc_id")
