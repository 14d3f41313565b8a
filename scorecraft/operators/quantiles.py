"""Exact quantiles of columns too large for one task.

Spark's exact ``percentile`` keeps every distinct value of a column in one final buffer. Here
a rank is searched for in passes over the table. A pass takes two values close to the rank from
a sketch (``percentile_approx``) and counts the rows below, at, between and above them. The
rank is then found at one of the two, or lies strictly between two known values with few rows
left. Once a bracket holds no more than ``GATHERED`` rows, they are counted by value and the
rank is read off.

What reaches the driver does not grow with the table, and values repeated any number of times
do no harm. A table of up to ``GATHERED`` rows needs one pass after the count, larger ones two
more for every factor of several thousand.

Quantile ``p`` is linearly interpolated at position ``p (n - 1)`` of the sorted values
(0-based), the usual definition (``{1, 2, 3, 10}`` has median 2.5).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that are gathered for each rank in the end.
GATHERED = 10_000
#: The sketch misses a rank by one row in so many at most.
ACCURACY = 10_000


@dataclass
class _Rank:
    """The value with ``rank`` others before it, known to lie between ``low`` and ``high``."""

    column: str
    rank: int
    inside: int
    before: int = 0
    low: float | None = None
    high: float | None = None
    value: float | None = None

    @property
    def bracket(self) -> tuple:
        return self.column, self.low, self.high

    def settle(self, values: list[tuple[float, int]], gaps: list[int]) -> None:
        """Take the value, or the gap beside the values, that holds the rank.

        ``values`` have their counts; ``gaps`` are the counts before, between and after them.
        """
        edges = [self.low, *[v for v, _ in values], self.high]
        left = self.rank - self.before
        for i, gap in enumerate(gaps):
            if left < gap:
                self.low, self.high, self.inside, self.before = edges[i], edges[i + 1], gap, self.rank - left
                return
            left -= gap
            if i < len(values):
                if left < values[i][1]:
                    self.value = values[i][0]
                    return
                left -= values[i][1]
        raise ValueError(f"the rows of {self.column} changed between two passes")


def _inside(bracket: tuple) -> Column:
    column, low, high = bracket
    x = F.col(column).cast("double")
    bounds = x.isNotNull()
    if low is not None:
        bounds = bounds & (x > low)
    if high is not None:
        bounds = bounds & (x < high)
    return F.when(bounds, x)


def _narrow(df: DataFrame, ranks: list[_Rank], accuracy: int) -> None:
    """One pass: two values around every rank, and the counts beside them."""
    near = {}
    for r in ranks:
        share = (r.rank - r.before + 0.5) / r.inside
        near.setdefault(r.bracket, []).extend([max(0.0, share - 2 / accuracy), min(1.0, share + 2 / accuracy)])
    sketched = df.agg(*[F.percentile_approx(_inside(b), shares, accuracy).alias(str(i)) for i, (b, shares) in enumerate(near.items())]).first()
    found = {b: dict(zip(shares, sketched[i])) for i, (b, shares) in enumerate(near.items())}
    edges, counts = [], []
    for r in ranks:
        share, x = (r.rank - r.before + 0.5) / r.inside, _inside(r.bracket)
        a, b = found[r.bracket][max(0.0, share - 2 / accuracy)], found[r.bracket][min(1.0, share + 2 / accuracy)]
        edges.append((a, b))
        counts += [F.count_if(x < a), F.count_if(x == a), F.count_if((x > a) & (x < b)), F.count_if((x == b) & (x > a))]
    row = df.agg(*[c.alias(str(i)) for i, c in enumerate(counts)]).first()
    for i, (r, (a, b)) in enumerate(zip(ranks, edges)):
        below, at_a, between, at_b = row[4 * i:4 * i + 4]
        r.settle([(a, at_a), (b, at_b)], [below, between, r.inside - below - at_a - between - at_b])


def _gather(df: DataFrame, ranks: list[_Rank]) -> None:
    """Count the few rows of all brackets by value."""
    brackets = list(dict.fromkeys(r.bracket for r in ranks))
    pairs = F.array(*[F.struct(F.lit(i).alias("bracket"), _inside(b).alias("value")) for i, b in enumerate(brackets)])
    counted = {b: [] for b in brackets}
    for row in df.select(F.inline(pairs)).where("value is not null").groupBy("bracket", "value").count().collect():
        counted[brackets[row["bracket"]]].append((row["value"], row["count"]))
    for r in ranks:
        values = sorted(counted[r.bracket], key=lambda v: (math.isnan(v[0]), v[0]))
        r.settle(values, [0] * (len(values) + 1))


def exact_quantiles_many(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                         accuracy: int = ACCURACY, gathered: int = GATHERED) -> dict[str, tuple[int, list[float | None]]]:
    """{column: (non-null values, exact quantiles)}; all columns share the passes."""
    if not columns:
        return {}
    counts = df.agg(*[F.count(c).alias(str(i)) for i, c in enumerate(columns)]).first()
    sizes = dict(zip(columns, counts))
    places = {(c, p): p * (n - 1) for c, n in sizes.items() if n for p in map(float, probs)}
    ranks = {(c, i): _Rank(c, i, sizes[c]) for (c, _), at in places.items() for i in {math.floor(at), math.ceil(at)}}
    while open_ := [r for r in ranks.values() if r.value is None]:
        if wide := [r for r in open_ if r.inside > gathered]:
            _narrow(df, wide, accuracy)
        else:
            _gather(df, open_)

    def quantile(column: str, p: float) -> float | None:
        if not sizes[column]:
            return None
        at = places[column, p]
        low, high = ranks[column, math.floor(at)].value, ranks[column, math.ceil(at)].value
        return low if low == high else low + (high - low) * (at - math.floor(at))

    return {c: (sizes[c], [quantile(c, float(p)) for p in probs]) for c in columns}


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> tuple[int, list[float | None]]:
    """(n, exact interpolated quantiles) of the non-null values of ``column``."""
    return exact_quantiles_many(df, [column], probs)[column]


def exact_medians(df: DataFrame, columns: Sequence[str]) -> list[float | None]:
    found = exact_quantiles_many(df, columns, [0.5])
    return [found[c][1][0] for c in columns]


def exact_median(df: DataFrame, column: str) -> float | None:
    return exact_medians(df, [column])[0]
