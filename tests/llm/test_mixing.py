"""Targets worked out by hand, budgets met, and the knapsack against all choices."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from scorecraft.llm.mixing import fill, mix_sources, mixed_documents


@pytest.mark.parametrize("counts, budget", [({5: 3, 7: 2, 11: 1}, 23), ({4: 5}, 10), ({3: 1, 50: 2}, 52), ({0: 3}, 0), ({1: 4, 6: 4}, 28)])
def test_fill_comes_as_near_as_any_choice_of_the_rest(counts, budget):
    taken = fill(counts, budget)
    assert all(0 <= taken[size] <= n for size, n in counts.items())
    base = {size: n * budget // max(1, sum(s * m for s, m in counts.items())) for size, n in counts.items()}
    totals = [sum(s * n for s, n in zip(counts, choice)) for choice in product(*[range(base[s], n + 1) for s, n in counts.items()])]
    assert sum(s * n for s, n in taken.items()) == max(t for t in totals if t <= budget)


def test_targets_stop_at_twice_the_source(spark):
    # Made up: 10, 100 and 90 words with weights 3, 1, 2 share 300 words. By weight alone they get 150, 50 and 100.
    # The first stops at 20, which leaves 93 and 187; the last stops at 180, which leaves 100.
    rows = [(1, "w " * 10, "a"), *[(k, "w " * 10, "b") for k in range(10, 20)], *[(k, "w " * 9, None) for k in range(20, 30)]]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    target = {r.source_size: r.target for r in mix}
    assert target == pytest.approx({10: 20.0, 100: 100.0, 90: 180.0})
    taken = {size: sum(r.taken for r in mix if r.source_size == size) for size in target}
    assert taken == {10: 20, 100: 100, 90: 180}


def test_budgets_are_met_and_reruns_agree(corpus):
    corpus = corpus.where("length(text) < 10000 or text is null")
    rows = mix_sources(corpus).collect()
    assert len(rows) == corpus.count()
    sources = {(r.source_size, r.target) for r in rows}
    for size, target in sources:
        taken = sum(r.taken for r in rows if r.source_size == size)
        assert target - 5 <= taken <= target + 1
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    again = {r.doc_id: r.taken for r in mix_sources(corpus.repartition(3)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_mixed_documents_repeat_rows(corpus):
    repeats = {r.doc_id: r.repeats for r in mix_sources(corpus).collect()}
    mixed = mixed_documents(corpus)
    assert mixed.columns == corpus.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {d: n for d, n in repeats.items() if n}


def test_empty_table_and_texts_without_words(corpus):
    assert mix_sources(corpus.where(F.lit(False))).collect() == []
    assert {r.taken for r in mix_sources(corpus.where("text is null or text = ''")).collect()} == {0}
