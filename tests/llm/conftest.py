"""Small corpora for the tests of the corpus operators. All texts are made up for the tests."""

import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ter", "ran", "su", "vel", "ost", "in", "pra"]


@pytest.fixture(scope="session")
def prose():
    """prose(seed, n): n made-up words."""
    def make(seed, n):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def corpus(spark, prose):
    """Copies, near copies, shared passages, very long, empty and null texts, odd white space."""
    base, passage = prose(1, 300).split(), prose(2, 60)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (10, 150, 290)]
    texts = [" ".join(base), *near, " ".join(base), "  ".join(base) + "\n", prose(3, 80) + " " + passage, passage + "\t" + prose(4, 90),
             prose(5, 49), prose(5, 49), prose(6, 3), prose(6, 3), "", None, None, "   \x1c", "naïve \U0001f600 café",
             prose(7, 30_000), prose(8, 120), " ".join(["again"] * 200), "x " + " ".join(["again"] * 120)]
    texts += [prose(100 + k, 20 + k) for k in range(60)]
    rows = [(k * 7, text, None if k % 9 == 0 else f"s{k % 4}", "kept") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, anchor string").repartition(5)
