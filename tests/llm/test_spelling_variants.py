"""Spelling variants against comparing every word with every other. All words are made up for the tests."""

import random
import re
import zlib
from collections import Counter

import pytest

from scorecraft.llm.spelling_variants import SortedList, group_variants, word_counts


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(words):
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    best = {w: min(near[w], key=lambda o: (-words[o], o)) for w in words if near[w]}
    form = {w: b for w, b in best.items() if words[b] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.fixture(scope="module")
def vocabulary():
    draw = random.Random(8)
    words = {"".join(draw.choices("abé", k=draw.randint(5, 8))): draw.randint(3, 500) for _ in range(900)}
    return words | {"straße": 40, "strasse": 90, "strase": 7, "a" * 400: 5, "a" * 401: 5, "a" * 399 + "b": 50, "\U0001f600\U0001f600abc": 3, "\U0001f600\U0001f601abc": 9}


def test_sorted_list_finds_all_near_words(vocabulary):
    words = sorted(vocabulary)
    listed = SortedList(words)
    for word in [*words[::7], "", "a", "zzzzzz"]:
        assert [words[i] for i in listed.near(word)] == [o for o in words if one_edit(word, o)]


@pytest.mark.parametrize("longest", [20_000, 5])
def test_equals_comparing_all(spark, vocabulary, longest):
    table = spark.createDataFrame([(w, n, "own") for w, n in vocabulary.items()] + [(None, 9, "own")], "word string, n long, root string").repartition(4)
    found = group_variants(table, longest).collect()
    assert len(found) == len(vocabulary) and set(map(tuple, found)) == brute_force(vocabulary)


def test_counts_equal_python(spark, corpus, prose):
    docs = corpus.select("doc_id", "text").unionByName(spark.createDataFrame([(1, "ÉCOLE école École Überall-überall"), (2, prose(1, 5000))], "doc_id long, text string"))
    counts = Counter()
    for row in docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{row.doc_id}:{run}".encode())
            counts[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    assert {r.word: r.n for r in word_counts(docs).collect()} == {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}


def test_empty_table(spark):
    assert group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
