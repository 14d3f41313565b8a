"""The join against a comparison of all pairs."""

import pytest
from pyspark.sql import functions as F

from scorecraft.llm.similarity_join import ngram_jaccard_join, runs_needed, without_near_copies


def grams(text):
    words = (text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    sets = {r.doc_id: grams(r.text) for r in rows}
    links = {a: {b for b in sets if a != b and sets[a] and sets[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8} for a in sets}
    label = {a: a for a in sets}
    for _ in sets:
        label = {a: min([label[a], *(label[b] for b in links[a])]) for a in sets}
    return {a: (label[a], len(links[a])) for a in sets}


@pytest.mark.parametrize("bucket", [256, 2])
def test_equals_all_pairs(corpus, bucket):
    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_jaccard_join(corpus, bucket=bucket).collect()}
    assert found == all_pairs(corpus.collect())


def test_on_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_jaccard_join(docs).collect()}
    assert found == all_pairs(docs.collect())


def test_one_document_of_each_class_stays(corpus):
    kept = without_near_copies(corpus)
    expected = {a for a, (label, _) in all_pairs(corpus.collect()).items() if a == label}
    assert kept.columns == corpus.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(expected)


def test_repeated_rows_count_as_copies(corpus):
    one = corpus.where("doc_id = 0")
    assert [(r.class_id, r.n_links) for r in ngram_jaccard_join(one.unionByName(one)).collect()] == [(0, 1), (0, 1)]


def test_empty_table(corpus):
    assert ngram_jaccard_join(corpus.where(F.lit(False))).collect() == []


def test_deeper_trees_need_more_runs():
    assert runs_needed(1, 0.8, 0.99) < runs_needed(4, 0.8, 0.99) < runs_needed(4, 0.8, 0.9999)
