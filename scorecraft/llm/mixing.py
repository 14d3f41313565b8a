"""A mix of sources with given weights, filled to the word.

Every source has a budget of words. Whole copies of the source come first; the rest of
the budget is a subset-sum problem over document lengths. Documents of equal length are
interchangeable there, so the problem needs only the number of documents of each length:
an even share of every length is taken, and a bounded knapsack over the lengths left
closes the gap. A seeded order then says which documents of a length are taken.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.llm.staging import staged
from scorecraft.llm.words import WORD_PATTERN

#: The knapsack closes gaps up to so many words; longest documents first bring larger gaps down to it.
GAP = 1 << 14
#: Parts of a (source, length) group that are ranked apart, so that none is one task's work.
PARTS = 256


def fill(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each length to take for a total near ``budget``, never above it.

    ``counts`` has the number of documents by length; ``budget`` is at most their total.
    """
    total = sum(size * n for size, n in counts.items())
    taken = {size: n * budget // total if total else 0 for size, n in counts.items()}
    left = {size: counts[size] - n for size, n in taken.items() if size and counts[size] > n}
    gap = budget - sum(size * n for size, n in taken.items())
    for size in sorted(left, reverse=True):
        if gap > GAP:
            n = min(left[size], gap // size)
            taken[size] += n
            left[size] -= n
            gap -= n * size
    # Bit s of `reached` says that some choice has s words in all; counts split into powers of two.
    steps, reached = [], 1
    full = (1 << (gap + 1)) - 1
    for size in sorted(left):
        n, k = min(left[size], gap // size), 1
        while n > 0 and not reached >> gap & 1:
            k = min(k, n)
            steps.append((size, k, reached))
            reached |= (reached << size * k) & full
            n, k = n - k, k * 2
    best = reached.bit_length() - 1
    for size, k, before in reversed(steps):
        if not before >> best & 1:
            taken[size] += k
            best -= size * k
    return taken


def _plan(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeats of every document of a source, and how many of each length get one more."""
    total, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    repeats = int(target // total) if total else 0
    extra = fill(dict(zip(rows["size"].tolist(), rows["n"].tolist())), min(total, round(target - repeats * total)))
    return pd.DataFrame({"key": rows["key"], "size": rows["size"], "source_size": total, "target": target,
                         "repeats": repeats, "extra": rows["size"].map(extra)})


def source_targets(totals: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source. ``totals``: key, source_size.

    Weights repeat over the sources in order of key. No target exceeds ``most`` times its
    source; what is cut off goes to the others by weight. So every target is the smaller
    of that limit and weight * level, with one level for all, found by passing the sources
    in the order in which they reach their limit.
    """
    order = Window.orderBy("key")
    weighted = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), "key")
    full = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = weighted.select(
        "*", ((F.sum("source_size").over(Window.partitionBy()) * share - F.coalesce(F.sum("source_size").over(full), F.lit(0)) * most)
              / F.sum("weight").over(rest)).alias("level"))
    level = levels.where(F.col("level") * F.col("weight") <= F.col("source_size") * most).agg(F.min_by("level", F.struct(F.col("source_size") / F.col("weight"), "key")).alias("level"))
    return weighted.join(F.broadcast(level)).select(
        "key", "source_size", F.least(F.col("source_size") * F.lit(float(most)), F.col("weight") * F.col("level")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 5) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, repeats, taken.

    ``docs`` has doc_id, text and source. Sizes are words; the mix has ``share`` times the
    words of all documents. Sources in code-point order, null last, get the weights in
    turn (see ``source_targets``). Each source's words come as near its target as whole
    documents allow, from below. The same rows give the same mix.

    Null texts have size 0 and take no words. Rows that share a doc_id are documents of
    their own, ranked apart by text. Other columns are ignored. No rows in, no rows out.
    """
    key = F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source"))
    ticket = F.xxhash64(F.lit(seed), "doc_id", "text")
    sizes = staged(docs.select(
        "doc_id", key.alias("key"), F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        ticket.alias("ticket"), F.pmod(ticket, F.lit(PARTS)).cast("int").alias("part")), "sizes")
    parts = sizes.groupBy("key", "size", "part").agg(F.count("*").alias("n"))
    lengths = parts.groupBy("key", "size").agg(F.sum("n").alias("n"))
    totals = lengths.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    plan = lengths.join(source_targets(totals, weights, share, most), "key").groupBy("key").applyInPandas(
        _plan, "key string, size long, source_size long, target double, repeats int, extra long")

    before = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).join(plan, ["key", "size"]).drop("n")
    place = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("ticket", "doc_id"))
    repeats = F.col("repeats") + (F.col("offset") + F.col("place") <= F.col("extra")).cast("int")
    return sizes.withColumn("place", place).join(offsets, ["key", "size", "part"]).select(
        "doc_id", "size", "source_size", "target", repeats.alias("repeats"), (repeats * F.col("size")).alias("taken"), "ticket")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with every row as often as the mix takes it."""
    seed = settings.get("seed", 5)
    taken = mix_sources(docs, **settings).where("repeats > 0").groupBy("doc_id", "ticket").agg(F.max("repeats").alias("repeats_"))
    keyed = docs.withColumn("ticket", F.xxhash64(F.lit(seed), "doc_id", "text"))
    return keyed.join(taken, ["doc_id", "ticket"]).withColumn("copy_", F.explode(F.sequence(F.lit(1), "repeats_"))).select(*docs.columns)
