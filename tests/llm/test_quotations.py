"""Replies found by what they quote. The messages are made up for the test."""

from pyspark.sql import functions as F

from scorecraft.llm import quotations
from scorecraft.llm.quotations import link_quotations

SCHEMA = "conv_id long, turn long, role string, text string"


def by_id(messages):
    return {(r.conv_id, r.turn): r for r in link_quotations(messages).collect() if r.copy == 0}


def test_replies_and_order(spark):
    rows = [(1, 0, "user", "Where is the key?\nI looked."), (2, 0, "user", "> where is  the KEY?\nUnder the mat."),
            (3, 0, "user", ">> Where is the key?\n> Under the mat.\nThanks"), (4, 0, "user", None), (4, 1, "assistant", "> never said\nHm"), (5, 0, "user", "")]
    messages = spark.createDataFrame(rows + rows[:1], SCHEMA)
    found = by_id(messages)
    assert {k: r.reply_to and tuple(r.reply_to) for k, r in found.items()} == {(1, 0): None, (2, 0): (1, 0, 0), (3, 0): (2, 0, 0), (4, 0): None, (4, 1): (4, 0, 0), (5, 0): None}
    assert [found[k].place for k in ((1, 0), (2, 0), (3, 0), (4, 0), (4, 1), (5, 0))] == [1, 3, 4, 1, 2, 1]
    assert (found[3, 0].text, found[3, 0].levels) == ("Thanks", 2)
    assert [found[k].conversation for k in ((1, 0), (2, 0), (3, 0), (4, 1), (5, 0))] == [1, 1, 1, 4, 5]
    assert [k for k, r in found.items() if r.quoted] and not found[4, 1].quoted
    assert link_quotations(messages.where(F.lit(False))).collect() == []


def test_copies_are_resolved_and_odd_rows_have_a_place(spark):
    rows = [(1, 0, "user", "Hello"), (2, 0, "user", "Hello"), (3, 0, "user", "> Hello\nHi"), (3, None, "user", "first"),
            (4, 0, "user", "yes"), (4, 1, "user", "yes"), (4, 2, "user", "> yes\nno"), (4, 2, "user", None), (4, 2, "user", None),
            (None, 1, "user", "lost"), (None, 1, "user", "lost"), (None, None, None, None)]
    found = link_quotations(spark.createDataFrame(rows, SCHEMA).withColumn("place", F.lit("another column"))).collect()
    texts = [(r.conv_id if r.conv_id < 5 else None, r.turn, r.text) for r in found]
    assert sorted(texts, key=str) == sorted([(c, -1 if t is None else t, (text or "").split("\n")[-1]) for c, t, _, text in rows], key=str)
    assert len({(r.conv_id, r.turn, r.copy) for r in found}) == len({(r.conversation, r.place) for r in found}) == len(rows)
    assert sorted(r.conversation for r in found) == [1, 1, 1, 2, 4, 4, 4, 4, 4, 5, 6, 7]
    found = {(r.conv_id, r.turn, r.text): r for r in found}
    assert (found[3, -1, "first"].place, found[3, 0, "Hi"].place, tuple(found[3, 0, "Hi"].reply_to), found[3, 0, "Hi"].quoted) == (2, 3, (1, 0, 0), True)
    assert tuple(found[4, 2, "no"].reply_to) == tuple(found[4, 2, ""].reply_to) == (4, 1, 0)


def test_whole_passages_at_every_level_from_any_thread(spark):
    rows = [(1, 0, "user", "> The lid\n>\n> is stuck.\nTurn it."), (1, 1, "user", ">> Is it red?\nNo"), (2, 0, "user", "is stuck."),
            (3, 0, "user", "Help!\nThe lid\n\nis  stuck."), (3, 1, "user", "> Turn it.\nHow?"), (5, 0, "user", "Is it red?"),
            (6, 0, "user", "> left\nright"), (7, 0, "user", "> right\nleft"), (8, 0, "user", "> Help!\n> changed\nWhat?")]
    found = by_id(spark.createDataFrame(rows, SCHEMA))
    replies = {k: tuple(r.reply_to)[:2] for k, r in found.items() if r.quoted}
    assert replies == {(1, 0): (3, 0), (1, 1): (5, 0), (3, 1): (1, 0), (6, 0): (7, 0), (7, 0): (6, 0), (8, 0): (3, 0)}
    assert {k: r.conversation for k, r in found.items()} == {k: {2: 2, 6: 6, 7: 6}.get(k[0], 1) for k in found}
    assert all(found[k].place > found[o].place for k, o in replies.items() if k != (6, 0))
    assert sorted(r.place for r in found.values() if r.conversation == 1) == [1, 2, 3, 4, 5, 6]


def test_long_threads_are_ordered_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(quotations, "BLOCK_TURNS", 7)
    rows = [(c, 3 * t, "user", f"line {c} {t}" + ("\n> line 1 5" if (c, t) == (2, 0) else "")) for c in (1, 2, 3) for t in range(40)]
    found = by_id(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert [found[r[:2]].place for r in rows] == [*range(1, 81), *range(1, 41)]
    assert tuple(found[2, 0].reply_to) == (1, 15, 0)
    assert all(tuple(found[c, 3 * t].reply_to) == (c, 3 * t - 3, 0) for c in (1, 2, 3) for t in range(1, 40))
