"""Removal of repeated passages against a search through all windows."""

import pytest
from pyspark.sql import functions as F

from scorecraft.llm.repeated_passages import cut_repeated_passages


def searched(rows, window):
    words = {r.doc_id: (r.text or "").encode().split() for r in rows}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - window + 1):
            first.setdefault(tuple(words[doc][i:i + window]), doc)
    out = {}
    for doc, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i:i + window])] < doc:
                gone |= set(range(i, i + window))
        out[doc] = (len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode())
    return out


@pytest.mark.parametrize("window", [50, 20, 3])
def test_equals_search(corpus, window):
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in cut_repeated_passages(corpus, window).collect()}
    assert found == searched(corpus.collect(), window)


def test_on_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in cut_repeated_passages(docs).collect()}
    assert found == searched(docs.collect(), 50)


def test_intervals_are_maximal_and_add_up(corpus):
    for row in cut_repeated_passages(corpus).collect():
        assert sum(x.end - x.start for x in row.removed) == row.n_removed
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_empty_table(corpus):
    assert cut_repeated_passages(corpus.where(F.lit(False))).collect() == []
