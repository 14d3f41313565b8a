"""Spelling variants: words that differ by one character, grouped under the more frequent form.

No word is compared with all others. Of two words that are one edit apart, either the first
half of a word is a beginning of the other, or its second half is an end of the other. So the
vocabulary is dealt into sorted lists of words with a common beginning, and into lists of
reversed words with a common end.

In a list, a word is compared with the others from top to bottom. The edit distance is worked
out row by row, a row for each letter of the listed word, and only in the band of three cells
that one edit can reach. Neighbours in a sorted list share their first letters, so the rows of
these letters are kept. Once a row has no cell below two, all words with the letters so far are
skipped together.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.staging import staged

LOWER = "abcdefghijklmnopqrstuvwxyz"
#: Lists of more words are dealt to several tasks.
LONGEST_LIST = 20_000


class SortedList:
    """Sorted words, how many first letters each shares with the one before, and where that number next falls."""

    def __init__(self, words: list[str]):
        self.words = words
        self.shared = [0] + [len(commonprefix(pair)) for pair in zip(words, words[1:])]
        self.falls, higher = [len(words)] * len(words), []
        for i, shared in enumerate(self.shared):
            while higher and self.shared[higher[-1]] > shared:
                self.falls[higher.pop()] = i
            higher.append(i)

    def near(self, word: str) -> Iterator[int]:
        """Places of the words that are exactly one insertion, deletion or replacement away."""
        letters = word + "\0\0\0"
        rows, at, end = [(2, 0, 1)], 0, len(self.words)
        while at < end:
            listed = self.words[at]
            del rows[self.shared[at] + 1:]
            before, same, after = rows[-1]
            for i in range(len(rows) - 1, len(listed)):
                letter = listed[i]
                before = min(before + (i == 0 or letter != letters[i - 1]), same + 1)
                same = min(same + (letter != letters[i]), after + 1, before + 1)
                after = min(after + (letter != letters[i + 1]), same + 1)
                if (before > 1 and same > 1 and after > 1) or i > len(word):
                    at += 1
                    while at < end and self.shared[at] > i:
                        at = self.falls[at]
                    break
                rows.append((before, same, after))
            else:
                longer = len(word) - len(listed)
                if -1 <= longer <= 1 and (before, same, after)[longer + 1] == 1:
                    yield at
                at += 1


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """word, n: maximal runs of Latin letters in all whole texts, with A to Z in lower case.

    For one run in 97, chosen by checksum for each document and run, a letter is left out;
    this gives every corpus some misspellings.
    """
    lowered = F.translate("text", LOWER.upper(), LOWER)
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("run")).where(
        F.char_length("run") >= least_length)
    checksum, length = F.crc32(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "run")), F.char_length("run")
    place = (checksum % length).cast("int")
    shortened = F.concat(F.left("run", place), F.substring("run", place + 2, length))
    words = runs.select(F.when(checksum % 97 == 0, shortened).otherwise(F.col("run")).alias("word"))
    return words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _lists(words: DataFrame, longest: int) -> DataFrame:
    """Rows of the sorted lists: backwards, key, chunk, text, n, listed, asks.

    A word asks in the list of its own half, and is listed in those that words of its length
    or one letter more or less ask in. Long lists are cut into chunks; a word then asks in
    each of them.
    """
    length = F.char_length("word")

    def places(backwards: bool) -> Column:
        text = F.reverse("word") if backwards else F.col("word")
        half = lambda more: F.floor((length + more + int(backwards)) / 2).cast("int")
        halves = F.array_distinct(F.array(half(-1), half(0), half(1)))
        return F.transform(halves, lambda h: F.struct(F.lit(backwards).alias("backwards"), F.left(text, h).alias("key"), text.alias("text"), (h == half(0)).alias("asks")))

    rows = words.select("n", F.inline(F.concat(places(False), places(True))))
    list_ = ["backwards", "key"]
    long_lists = staged(rows.groupBy(list_).agg(F.ceil(F.count("*") / longest).cast("int").alias("chunks")).where("chunks > 1"), "long-word-lists")
    chunks = F.coalesce("chunks", F.lit(1))
    own = F.pmod(F.xxhash64("text"), chunks)
    return rows.join(long_lists, list_, "left").withColumn("own", own).withColumn("chunk", F.explode(F.sequence(F.lit(0), chunks - 1))).withColumn(
        "listed", F.col("chunk") == F.col("own")).where("listed or asks").select(*list_, "chunk", "text", "n", "listed", "asks")


def _found(rows: list[tuple]) -> Iterator[tuple]:
    """For every asking word of one list: the word, its near words, and the first of them by count and spelling."""
    backwards = rows[0][0]
    listed = [r for r in rows if r[5]]
    words = SortedList([r[3] for r in listed])
    for *_, text, _, _, asks in rows:
        if not asks:
            continue
        word = text[::-1] if backwards else text
        near = [(-listed[i][4], listed[i][3][::-1] if backwards else listed[i][3]) for i in words.near(text)]
        if backwards:
            # Words with a common first half meet in the other list.
            near = [(n, other) for n, other in near if other[:len(word) // 2] != word[:len(word) // 2]]
        if near:
            n, best = min(near)
            yield word, len(near), -n, best


def near_words(words: DataFrame, longest: int = LONGEST_LIST) -> DataFrame:
    """word, n_near, best (n and word of the most frequent near word, the smallest of equals)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lists() -> Iterator[list[tuple]]:
            held = []
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    if held and held[0][:3] != row[:3]:
                        yield held
                        held = []
                    held.append(row)
            if held:
                yield held

        out = []
        for rows in lists():
            if len(rows) > 1:
                out += _found(rows)
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["word", "n_near", "near_n", "near"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["word", "n_near", "near_n", "near"])

    order = ["backwards", "key", "chunk"]
    dealt = _lists(words, longest).repartition(*order).sortWithinPartitions(*order, "text")
    found = dealt.mapInArrow(run, "word string, n_near long, near_n long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: forms followed to the last one. Every pass doubles the steps that a word has gone."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, longest: int = LONGEST_LIST) -> DataFrame:
    """Every word with the form that it is most likely a variant of: word, form, root, n, n_near, form_n.

    ``words`` has word (unique) and n. A word's form is its most frequent near word, the
    smallest of equals, if that is at least twice as frequent; else null. ``root`` follows
    the forms to the last, and is the word itself where there is none. Rows without a word
    are left out; an empty table gives an empty result; other columns are ignored. Words may
    have any length and letters, and are compared by code points.
    """
    words = staged(words.where("word is not null").select("word", "n"), "words")
    near = near_words(words, longest)
    likely = F.col("best.n") <= -2 * F.col("n")
    formed = staged(words.join(near, "word", "left").select(
        "word", F.when(likely, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(likely, -F.col("best.n")).alias("form_n")), "word-forms")
    return formed.join(_roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
