"""Short codes for vectors: every part of a vector becomes the index of its nearest codebook entry.

The codebooks come from k-means over whole-valued components, one codebook for each part of
the vectors, in exact integer arithmetic. No round compares every vector with every entry:

1. The vectors lie in blocks. In each block, every part position has a tree of balls (an
   anchors hierarchy). About sqrt(n) anchors each own the points nearest to them; pairs of
   their balls are merged upwards into one tree, and each anchor's points are split further
   in the same way, so the tree grows from the middle out. A ball caches the sum and the
   count of its points. The trees are written once and serve all rounds.
2. A round walks down the trees with a list of candidate entries. A ball inherits the list
   of the ball around it and drops the entries that are farther than another one from each
   of its points. A ball with one candidate left belongs to that entry as a whole: its
   cached sum and count are added without a look at its points.

Between rounds only the codebooks and their sums travel, a fixed number of values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.staging import staged

#: Balls of so few points are not split.
LEAF = 16
#: Components beyond this would let squared distances exceed 64-bit integers.
LARGEST = 2**27

_BALLS = "points binary, order binary, spans binary, sums binary, radii binary"
_TREES = f"ids binary, parts array<struct<{_BALLS.replace(' binary', ': binary')}>>"
_ARROW_PARTS = pa.list_(pa.struct([(c.split()[0], pa.binary()) for c in _BALLS.split(", ")]))


def _owners(points: np.ndarray) -> np.ndarray:
    """For every point, the nearest of about sqrt(n) anchors (numbered from 0).

    Each new anchor is the point farthest from its own anchor. It can only win points that
    are farther from their anchor than half the distance between the two anchors, so it is
    compared with no others.
    """
    anchors, owner = [points[0]], np.zeros(len(points), np.int64)
    distance = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    for new in range(1, math.isqrt(len(points) - 1) + 1):
        farthest = distance.argmax()
        if distance[farthest] == 0:
            break
        anchor = points[farthest]
        gaps = np.sqrt(((np.array(anchors) - anchor) ** 2).sum(axis=1))
        open_ = np.flatnonzero(distance > gaps[owner] / 2)
        to_new = np.sqrt(((points[open_] - anchor) ** 2).sum(axis=1))
        won = to_new < distance[open_]
        owner[open_[won]], distance[open_[won]] = new, to_new[won]
        anchors.append(anchor)
    return owner


def _merged(balls: list, centres: np.ndarray, radii: np.ndarray):
    """Merge the two balls that fit into the smallest one, until a single ball is left."""
    centres, radii = centres.copy(), radii.copy()
    gaps = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2))
    sizes = (gaps + radii[:, None] + radii[None]) / 2
    np.fill_diagonal(sizes, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(sizes.argmin()), len(balls))
        balls[a] = (balls[a], balls[b])
        centres[a], radii[a] = (centres[a] + centres[b]) / 2, max(sizes[a, b], radii[a], radii[b])
        sizes[b, :] = sizes[:, b] = np.inf
        alive = np.isfinite(sizes[a])
        sizes[a, alive] = (np.sqrt(((centres[alive] - centres[a]) ** 2).sum(axis=1)) + radii[alive] + radii[a]) / 2
        sizes[:, a] = sizes[a]
        top = balls[a]
    return top


def _hierarchy(points: np.ndarray, members: np.ndarray):
    """A nested pair of balls, or the members of a ball that is not split."""
    if len(members) <= LEAF:
        return members
    own = points[members]
    owner = _owners(own)
    groups = [np.flatnonzero(owner == a) for a in range(owner.max() + 1)]
    if len(groups) == 1:
        return members
    centres = np.array([own[g].mean(axis=0) for g in groups])
    radii = np.array([np.sqrt(((own[g] - c) ** 2).sum(axis=1).max()) for g, c in zip(groups, centres)])
    return _merged([_hierarchy(points, members[g]) for g in groups], centres, radii)


def ball_tree(points: np.ndarray) -> dict[str, bytes]:
    """The tree over whole-valued ``points`` (n x width).

    Balls are listed with the outermost first: the range of their points in the stored
    ``order``, the positions of their two inner balls (or -1), their sum and their radius.
    """
    order, spans = [], []

    def place(ball) -> int:
        at, start = len(spans), sum(map(len, order))
        spans.append(None)
        if isinstance(ball, tuple):
            inner = [place(b) for b in ball]
        else:
            order.append(ball)
            inner = [-1, -1]
        spans[at] = (start, start + size(ball), *inner)
        return at

    def size(ball) -> int:
        return size(ball[0]) + size(ball[1]) if isinstance(ball, tuple) else len(ball)

    place(_hierarchy(points.astype(np.float64), np.arange(len(points))))
    order, spans = np.concatenate(order), np.array(spans, np.int64)
    points = points[order]
    totals = np.concatenate([np.zeros((1, points.shape[1]), np.int64), points.cumsum(axis=0, dtype=np.int64)])
    sums = totals[spans[:, 1]] - totals[spans[:, 0]]
    centres = sums / (spans[:, 1] - spans[:, 0])[:, None]
    radii = np.array([np.sqrt(((points[a:b] - c) ** 2).sum(axis=1).max()) for (a, b, *_), c in zip(spans, centres)])
    arrays = {"points": points.astype(np.int32), "order": order, "spans": spans, "sums": sums, "radii": radii}
    return {name: values.tobytes() for name, values in arrays.items()}


def nearest_entries(tree: dict[str, bytes], book: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
    """Which entry every ball or point of a tree belongs to; ties go to the lower index.

    The first result lists the balls that one entry owns as a whole: start and end of their
    points in the stored order, entry, sum. The others are the places of the points that
    had to be looked at, and their entries.
    """
    width = book.shape[1]
    points = np.frombuffer(tree["points"], np.int32).reshape(-1, width)
    spans = np.frombuffer(tree["spans"], np.int64).reshape(-1, 4)
    sums = np.frombuffer(tree["sums"], np.int64).reshape(-1, width)
    radii = np.frombuffer(tree["radii"], np.float64)
    apart = np.sqrt(((book[:, None] - book[None]).astype(np.float64) ** 2).sum(axis=2))
    balls, listed = np.array([0]), np.ones((1, len(book)), bool)
    owned, places, lists = [], [np.empty(0, np.int64)], [np.empty((0, len(book)), bool)]
    while len(balls):
        start, end, *inner = spans[balls].T
        centres = sums[balls] / (end - start)[:, None]
        distance = ((centres[:, None] - book[None]) ** 2).sum(axis=2)
        distance[~listed] = np.inf
        best = distance.argmin(axis=1)
        least = distance[np.arange(len(balls)), best][:, None]
        # Within a ball, the difference of two squared distances changes by 2 x radius x gap at most.
        # The last term is far above any rounding error.
        listed = listed & (distance - least <= 2 * radii[balls][:, None] * apart[best] + 1e-9 * (1 + least))
        whole = listed.sum(axis=1) == 1
        owned += [(start[i], end[i], best[i], sums[balls[i]]) for i in np.flatnonzero(whole)]
        leaf = ~whole & (inner[0] < 0)
        for i in np.flatnonzero(leaf):
            places.append(np.arange(start[i], end[i]))
            lists.append(np.broadcast_to(listed[i], (end[i] - start[i], len(book))))
        split = ~whole & ~leaf
        balls, listed = np.concatenate([i[split] for i in inner]), np.concatenate([listed[split]] * 2)
    places = np.concatenate(places)
    distance = ((points[places].astype(np.int64)[:, None] - book[None]) ** 2).sum(axis=2)
    distance[~np.concatenate(lists)] = np.iinfo(np.int64).max
    return owned, places, distance.argmin(axis=1)


def metric_trees(vectors: DataFrame, length: int, parts: int, block: int) -> DataFrame:
    """Blocks of up to ``block`` vectors with a tree for each part, written to the shared folder."""
    width = -(-length // parts)

    def plant(ids: list, rows: list) -> pa.RecordBatch:
        matrix = np.zeros((sum(map(len, ids)), parts * width), np.int64)
        matrix[:, :length] = np.concatenate(rows)
        trees = [ball_tree(matrix[:, p * width:(p + 1) * width]) for p in range(parts)]
        return pa.RecordBatch.from_arrays([pa.array([np.concatenate(ids).tobytes()]), pa.array([trees], _ARROW_PARTS)], ["ids", "parts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, held = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, block):
                cut = batch.slice(at, block)
                if held + cut.num_rows > block and held:
                    yield plant(ids, rows)
                    ids, rows, held = [], [], 0
                ids.append(cut.column("vec_id").to_numpy(zero_copy_only=False))
                rows.append(cut.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, length))
                held += cut.num_rows
        if held:
            yield plant(ids, rows)

    return staged(vectors.select("vec_id", "vector").mapInArrow(run, _TREES), "metric-trees")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def next_codebooks(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moved to the floored mean of the parts nearest to it; unused entries stay."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for row in _rows(batches):
            for p, tree in enumerate(row["parts"]):
                owned, places, nearest = nearest_entries(tree, books[p])
                for start, end, entry, cached in owned:
                    totals[p, entry] += np.append(cached, end - start)
                points = np.frombuffer(tree["points"], np.int32).reshape(-1, width)[places]
                np.add.at(totals[p], nearest, np.pad(points.astype(np.int64), ((0, 0), (0, 1)), constant_values=1))
        place, total = np.arange(totals.size), totals.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(place[total != 0]), pa.array(total[total != 0])], ["place", "total"])

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for r in trees.select("parts").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        sums[r.place] = r.total
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[..., width:]
    return np.where(counts > 0, sums[..., :width] // np.maximum(counts, 1), books)


def nearest_codes(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, code (two hex digits for each part) and the squared distance to the coded vector."""
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids = np.frombuffer(row["ids"], np.int64)
            codes, error = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
            for p, tree in enumerate(row["parts"]):
                entry = np.zeros(len(ids), np.int64)
                owned, places, nearest = nearest_entries(tree, books[p])
                entry[places] = nearest
                for start, end, owner, _ in owned:
                    entry[start:end] = owner
                order, points = np.frombuffer(tree["order"], np.int64), np.frombuffer(tree["points"], np.int32).reshape(-1, width)
                codes[order, p] = entry
                error[order] += ((points - books[p][entry]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], ["vec_id", "code", "error"])

    return trees.mapInArrow(run, "vec_id long, code string, error long")


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, block: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array (part, entry, component).

    ``vectors`` has vec_id (long, unique) and vector (array of whole-valued doubles). They
    are cut into ``parts`` equal consecutive parts, after zeros that make up a length which
    is no multiple. Each codebook starts as the parts of the ``entries`` (at most 256)
    smallest vec_ids, and moves ``rounds`` times.

    Rows whose id or vector is null, whose vector is empty or has a component that is null
    or not finite are left out. Vectors of another length than that of the smallest vec_id,
    and those with a component of 2**27 or more, take no part either; they are returned with a null code
    and error. An empty table gives an empty result and no codebook entries. Other columns
    are ignored.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    sound = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>").alias("vector"))
    small = F.forall("vector", lambda x: F.abs(x) < LARGEST)
    first = sound.where(small).orderBy("vec_id").limit(entries).collect()
    length = len(first[0].vector) if first else 0
    coded = small & (F.size("vector") == length)
    start = [r.vector for r in first if len(r.vector) == length]
    if len(start) < len(first):
        start = [r.vector for r in sound.where(coded).orderBy("vec_id").limit(entries).collect()]
    width = -(-length // parts)
    padded = np.zeros((len(start), parts * width), np.int64)
    if start:
        padded[:, :length] = start
    books = padded.reshape(len(start), parts, width).swapaxes(0, 1).copy()
    others = sound.where(~coded).select("vec_id", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    if not start:
        return others, books
    trees = metric_trees(sound.where(coded), length, parts, block)
    for _ in range(rounds):
        books = next_codebooks(trees, books)
    return nearest_codes(trees, books).unionByName(others), books
