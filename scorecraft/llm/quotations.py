"""Conversations put together from messages that quote each other.

A line that starts with one or more ``>`` is a quotation; their number is its level. Lines
of one level that follow each other are a passage. Passages are normalised, hashed as a
whole and joined with every stretch of as many lines that a message wrote itself. The
message found is the one replied to. Threads that quote each other become one conversation,
in which every reply stands after its original, without the quotations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.llm.components import connected_components
from scorecraft.llm.staging import staged
from scorecraft.operators.ranks import with_total_before

QUOTE = r"^[ \t]*(?:>[ \t]*)+"
#: Turns of a thread that are put in order together, so that a very long thread has many such blocks.
BLOCK_TURNS = 1000
KEY = ["conv_id", "turn", "copy"]


def _keyed(messages: DataFrame) -> DataFrame:
    """conv_id, turn, copy, role and text of every row; rows without conv_id get new ones after the greatest."""
    rows = messages.select(F.col("conv_id").cast("long"), F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), "role", "text")
    digest = F.xxhash64("role", "text")
    kept = rows.where("conv_id is not null").withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy(digest, "role", "text")) - 1)
    lost = rows.where("conv_id is null")
    if lost.isEmpty():
        return kept.select(*KEY, "role", "text")
    top = rows.agg(F.coalesce(F.max("conv_id"), F.lit(-1))).first()[0]
    same = Window.partitionBy("turn", "role", "text").orderBy("turn")
    lost = lost.select("turn", "role", "text", F.sha2(F.to_json(F.struct("role", "text")), 256).alias("digest"),
                       F.row_number().over(same).alias("nth"), F.lit(0).alias("all"), F.lit(1).alias("one"))
    numbered = with_total_before(lost, "all", ["turn", "digest", "nth"], "one")
    return kept.select(*KEY, "role", "text").unionByName(numbered.select((F.col("before") + top + 1).alias("conv_id"), "turn", F.lit(0).alias("copy"), "role", "text"))


def _lines(text: Column) -> Column:
    """Every line of a text with its quote level and its normalised words."""
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), "[^>]", ""))
    plain = lambda line: F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE, "")), r"\s+", " "))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"),
                       lambda line: F.struct(level(line).alias("level"), line.alias("line"), plain(line).alias("plain")))


def _digest(lines: Column) -> Column:
    return F.sha2(F.array_join(lines, "\n"), 256)


def _quoted(parsed: DataFrame) -> DataFrame:
    """The passages that messages quote, each as a whole (part 0) and by its lines (part 1), with the number of lines."""
    at = lambda i: F.get("lines", i)["level"]
    starts = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: (i == 0) | (at(i) != at(i - 1)))
    passages = parsed.where(F.exists("lines", lambda x: x["level"] > 0)).withColumn("starts", starts).select(
        *KEY, "lines", F.posexplode("starts").alias("k", "start"), F.coalesce(F.get("starts", F.col("k") + 1), F.size("lines")).alias("end"))
    passages = passages.select(*KEY, "start", at(F.col("start")).alias("level"), F.filter(
        F.slice("lines", F.col("start") + 1, F.col("end") - F.col("start"))["plain"], lambda x: x != "").alias("words")).where("level > 0 and size(words) > 0")
    whole = F.array(F.struct(F.lit(0).alias("part"), F.lit(0).alias("line"), F.size("words").alias("n"), _digest(F.col("words")).alias("digest")))
    single = F.transform("words", lambda x, i: F.struct(F.lit(1).alias("part"), i.alias("line"), F.lit(1).alias("n"), F.sha2(x, 256).alias("digest")))
    return passages.select(*KEY, "start", "level", F.inline(F.when(F.size("words") > 1, F.concat(whole, single)).otherwise(whole)))


def _written(parsed: DataFrame, lengths: list[int]) -> DataFrame:
    """Digests of all stretches of so many lines that a message wrote itself."""
    own = parsed.select(*KEY, F.filter("lines", lambda x: (x["level"] == 0) & (x["plain"] != ""))["plain"].alias("words"))
    fitting = own.select(*KEY, "words", F.explode(F.array(*map(F.lit, lengths))).alias("n")).where("n <= size(words)")
    return fitting.select(*KEY, F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1), lambda i: _digest(F.slice("words", i, F.col("n"))))).alias("digest"))


def _originals(parsed: DataFrame) -> DataFrame:
    """Every passage that leads somewhere: conv_id, turn, copy, level, part, start, line and the original's key."""
    quoted = staged(_quoted(parsed), "quoted")
    lengths = sorted(r.n for r in quoted.select("n").distinct().collect())
    written = staged(_written(parsed, lengths or [1]).distinct(), "written")

    # Of its own thread, the latest message before the reply; a message does not quote itself.
    before = Window.partitionBy("digest", "conv_id").orderBy("turn", "copy", "writes").rowsBetween(Window.unboundedPreceding, -1)
    both = quoted.withColumn("writes", F.lit(False)).unionByName(written.withColumn("writes", F.lit(True)), allowMissingColumns=True)
    own = both.withColumn("own", F.last(F.when(F.col("writes"), F.struct(*KEY)), ignorenulls=True).over(before)).where("not writes")

    # Of the others, the first message of the first thread, or of the last one where the first is the reply's own.
    firsts = written.groupBy("digest", "conv_id").agg(F.min(F.struct("turn", "copy")).alias("m")).select("digest", F.struct("conv_id", "m.turn", "m.copy").alias("m"))
    others = firsts.groupBy("digest").agg(F.min("m").alias("first"), F.max("m").alias("last"))
    other = F.when(F.col("first.conv_id") != F.col("conv_id"), F.col("first")).when(F.col("last.conv_id") != F.col("conv_id"), F.col("last"))
    found = own.join(others, "digest").withColumn("original", F.coalesce("own", other)).where("original is not null")

    # Single lines count only where the passage as a whole is found nowhere.
    return found.withColumn("best", F.min("part").over(Window.partitionBy(*KEY, "start"))).where("part = best") \
        .select(*KEY, "level", "part", "start", "line", "original")


def _hops(replies: DataFrame) -> DataFrame:
    """Number of changes of thread on the way from each message (id) over ``reply_to`` to a first one.

    The way doubles in every pass. Messages that reply to each other in a circle never reach
    an end; the smallest one of the circle then counts as a first message.
    """
    replies = staged(replies, "replies")
    state = replies.select("id", F.col("reply_to").alias("up"), F.coalesce((F.col("reply_to.conv_id") != F.col("id.conv_id")).cast("long"), F.lit(0)).alias("hops"), F.col("reply_to").alias("least"))
    seen = None
    while True:
        under_way = state.where("up is not null")
        now = under_way.agg(F.count("*"), F.sum(F.xxhash64("id", "least").cast("decimal(38,0)"))).first()
        if now[0] == 0:
            return state.select("id", "hops")
        if now == seen:
            firsts = under_way.where("least = id").select("id", F.lit(True).alias("first"))
            return _hops(replies.join(firsts, "id", "left").select("id", F.when(F.col("first").isNull(), F.col("reply_to")).alias("reply_to")))
        seen = now
        further = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("hops").alias("more"), F.col("least").alias("other"))
        state = staged(under_way.join(further, "up").select("id", F.col("next").alias("up"), (F.col("hops") + F.col("more")).alias("hops"), F.least("least", "other").alias("least"))
                       .unionByName(state.where("up is null")), "hops")


def link_quotations(messages: DataFrame) -> DataFrame:
    """One row per message: conversation, place, conv_id, turn, copy, role, text, reply_to, quoted, levels.

    ``messages`` has conv_id (the thread, a whole number), turn, role and text. ``reply_to``
    (conv_id, turn and copy) is the message that wrote the quoted passage: the latest
    earlier one of the same thread, or else the first one of the thread with the smallest
    conv_id (the greatest, where the smallest is the reply's own). Where no message has the
    whole passage, its single lines are looked up. Of several passages the one with the
    lowest level counts, and of those the last. Without any, it is the turn before in the
    thread, and ``quoted`` is false. ``text`` comes back without quotations; ``levels`` is
    the deepest level quoted.

    ``conversation`` is the smallest conv_id of the threads that quote each other, at any
    level. ``place`` counts its messages from 1, so that each stands after the one it
    replies to: by the changes of thread on the way back to a first message, then by thread
    and turn. Only where messages reply to each other in a circle, the smallest comes first.

    Null texts are empty; empty lines are never matched. A null turn comes before all
    others, as turn -1. Every row stays: ``copy`` counts the rows that share conv_id and turn
    from 0, by a hash of role and text. A row without conv_id is a conversation of its own,
    unless quotations link it; it gets a conv_id above all given ones. Other columns are ignored.
    """
    parsed = staged(_keyed(messages).select(*KEY, F.floor(F.col("turn") / BLOCK_TURNS).alias("block"), "role", _lines(F.col("text")).alias("lines")), "messages")
    originals = staged(_originals(parsed), "originals")
    threads = connected_components(originals.where("original.conv_id <> conv_id").select(F.col("conv_id").alias("a"), F.col("original.conv_id").alias("b")))
    chosen = originals.groupBy(*KEY).agg(F.min(F.struct("level", "part", -F.col("start"), -F.col("line"), "original")).alias("m")).select(*KEY, "m.original")

    blocks = parsed.groupBy("conv_id", "block").agg(F.max(F.struct("turn", "copy")).alias("last"))
    blocks = blocks.withColumn("last", F.lag("last").over(Window.partitionBy("conv_id").orderBy("block")))
    earlier = Window.partitionBy("conv_id", "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    before = parsed.select(*KEY, "block", F.max(F.struct("turn", "copy")).over(earlier).alias("m")).join(blocks, ["conv_id", "block"]) \
        .select(*KEY, F.coalesce("m", "last").alias("m"))
    replies = staged(before.join(chosen, KEY, "left").select(
        F.struct(*KEY).alias("id"), F.coalesce("original", F.when(F.col("m").isNotNull(), F.struct("conv_id", "m.turn", "m.copy"))).alias("reply_to"),
        F.col("original").isNotNull().alias("quoted")), "replies")

    ordered = replies.join(_hops(replies.select("id", "reply_to")), "id").select("id.*", "reply_to", "quoted", "hops") \
        .join(threads.withColumnRenamed("node", "conv_id"), "conv_id", "left").withColumn("conversation", F.coalesce("component", "conv_id")).withColumn("one", F.lit(1))
    placed = with_total_before(ordered, "conversation", ["hops", *KEY], "one")
    said = F.array_join(F.filter("lines", lambda x: x["level"] == 0)["line"], "\n")
    return parsed.join(placed, KEY).select(
        "conversation", (F.col("before") + 1).alias("place"), *KEY, "role", said.alias("text"), "reply_to", "quoted", F.array_max("lines.level").alias("levels"))
