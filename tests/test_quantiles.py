import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecraft.operators.quantiles import exact_medians, exact_quantiles, exact_quantiles_many

PROBS = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
COLUMNS = {
    "few": [1.0, 2.0, 3.0, 10.0],
    "one": [5.0],
    "ties": [2.0] * 4 + [7.0],
    "smooth": list(np.random.default_rng(1).normal(size=5001)),
    "steps": list(np.random.default_rng(2).integers(0, 40, size=3000).astype(float)),
    "two": [1.0] * 2500 + [2.0] * 2500,
    "tail": list(10.0 ** np.random.default_rng(3).uniform(-300, 300, size=4000)),
}


@pytest.mark.parametrize("accuracy, gathered", [(10_000, 10_000), (100, 50), (20, 1)])
def test_equals_numpy_however_small_the_brackets(spark, accuracy, gathered):
    longest = max(map(len, COLUMNS.values()))
    rows = list(zip(*[[float(x) for x in v] + [None] * (longest - len(v)) for v in COLUMNS.values()]))
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in COLUMNS)).repartition(4).cache()
    found = exact_quantiles_many(df, list(COLUMNS), PROBS, accuracy, gathered)
    for name, values in COLUMNS.items():
        assert found[name][0] == len(values)
        assert np.allclose(found[name][1], np.quantile(values, PROBS), rtol=1e-12, atol=0), name


def test_empty_column(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", [0.5]) == (0, [None])
    assert exact_medians(df, []) == []


def test_whole_numbers_and_infinity(spark):
    assert exact_medians(spark.range(7).withColumn("x", F.when(F.col("id") > 1, float("inf")).otherwise(0.0)), ["id", "x"]) == [3.0, float("inf")]
