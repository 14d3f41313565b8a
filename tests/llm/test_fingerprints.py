"""Likeness from peeled tables against sets of paragraphs."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scorecraft.llm.fingerprints import PARAGRAPH, compare_versions, differing_digests, signed, table


def test_equals_sets_of_paragraphs(corpus):
    texts = {r.doc_id: r.text or "" for r in corpus.collect()}
    order = sorted(texts, reverse=True)
    paragraphs = lambda text: {(p, n) for p, count in Counter(re.findall(PARAGRAPH, text)).items() for n in range(count)}
    alike = lambda a, b: 2 * len(a & b) / (len(a) + len(b)) if a or b else 1
    rows = compare_versions(corpus).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    prints = {}
    for row in rows:
        text = texts[row.doc_id]
        following = texts[order[(order.index(row.doc_id) + 1) % len(order)]]
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_edited == pytest.approx(alike(paragraphs(text), paragraphs(edited)))
        assert row.near_next == pytest.approx(alike(paragraphs(text), paragraphs(following)))
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
    assert len(set(prints.values())) == len({frozenset(paragraphs(t)) for t in prints})


def test_long_lines_have_several_paragraphs_and_repeats_count(spark, prose):
    texts = [prose(1, 400), "x" * 2000, "One line that is there again.\n" * 3, "One line that is there again.\n" * 9]
    rows = {r.doc_id: r for r in compare_versions(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert 0.5 < rows[0].near_edited < 0.8 and rows[1].near_edited > 0.2
    assert rows[3].near_next == pytest.approx(2 * 3 / 12) and rows[2].fingerprint != rows[3].fingerprint
    assert [p.sign for p in rows[3].next_difference] == [1] * 6 and len(rows[3].fingerprint) == 12 * 40


def test_small_tables_are_retried_larger(spark):
    versions = spark.createDataFrame([(1, list(range(300)), list(range(100, 350))), (2, [], []), (3, [5], [5])], "doc_id long, a array<long>, b array<long>")
    tables = [table(signed(F.col(side), 1)) for side in ("a", "b")]
    rows = versions.select("doc_id", differing_digests(F.col("a"), F.col("b"), *tables).alias("peeled")).collect()
    assert {r.doc_id: len(r.peeled) for r in rows} == {1: 150, 2: 0, 3: 0}
    assert {tuple(p) for r in rows for p in r.peeled} == {(d, 1) for d in range(100)} | {(d, -1) for d in range(300, 350)}


def test_one_document_and_none(corpus):
    row = compare_versions(corpus.where("doc_id = 0")).first()
    assert row.near_next == 1
    assert compare_versions(corpus.where(F.lit(False))).collect() == []
