import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from scorecraft.columns import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from scorecraft.operators import labels
from scorecraft.operators.preprocess import CustomerEncoder, CustomerEncoderModel, conform_features
from scorecraft.storage import storage_root


def table(spark):
    rows = [("C1", 1.0, "a", "x"), ("C2", 2.0, "b", None), ("C3", 3.0, None, "x"),
            ("C4", 10.0, "a", "y"), ("C5", None, "b", "y")]
    return spark.createDataFrame(rows, "CustomerId string, Recency double, ProductCategory_mode string, "
                                       "ChannelId_mode string")


def test_conform_fills_absent_columns(spark):
    out = conform_features(table(spark))
    assert out.columns == ["CustomerId", *NUMERIC_INPUTS, *CATEGORICAL_INPUTS]
    r = out.where("CustomerId = 'C5'").first()
    assert r.Recency is None and r.Frequency == 0.0


def test_encoder_statistics_and_laws(spark):
    t = table(spark)
    enc = CustomerEncoder().fit(t)
    imputed = {r.CustomerId: r for r in conform_features(t).select("CustomerId", *enc.imputed_numeric()).collect()}
    assert imputed["C5"].Recency == 2.5
    scaled = conform_features(t).select(*enc.scaled_numeric())
    stats = scaled.agg(F.avg("Recency"), F.stddev_pop("Recency"), F.avg("Frequency")).first()
    assert abs(stats[0]) < 1e-12 and math.isclose(stats[1], 1.0) and stats[2] == 0.0
    assert enc.getOrDefault(enc.modes) == ["a", "x"]
    names = enc.feature_names()
    assert names[14:] == ["ProductCategory_mode=a", "ProductCategory_mode=b",
                          "ChannelId_mode=x", "ChannelId_mode=y"]
    long = enc.design_matrix(t).groupBy("CustomerId").agg(F.count("slot").alias("k")).collect()
    assert {r.k for r in long} == {18}
    unseen = spark.createDataFrame([("Z", 1.0, "zzz", "x")], t.schema)
    vec = enc.transform(unseen).first().features.toArray()
    assert list(vec[14:16]) == [0.0, 0.0] and list(vec[16:]) == [1.0, 0.0]


def test_pipeline_round_trip_gives_same_scores(spark, tmp_path):
    t = table(spark).withColumn("label", (F.coalesce("ProductCategory_mode", F.lit("")) == "a").cast("double"))
    enc = CustomerEncoder().fit(t)
    clf = LogisticRegression(maxIter=50).fit(enc.transform(t))
    pipe = PipelineModel(stages=[enc, clf])
    path = storage_root(spark) + "/test-pipeline-" + tmp_path.name
    pipe.write().overwrite().save(path)
    again = PipelineModel.load(path)
    assert isinstance(again.stages[0], CustomerEncoderModel)
    a = [r.probability.toArray().tolist() for r in pipe.transform(t).orderBy("CustomerId").collect()]
    b = [r.probability.toArray().tolist() for r in again.transform(t).orderBy("CustomerId").collect()]
    assert a == b


def test_kmeans_segments_are_a_local_optimum(spark, sf001):
    from scorecraft import jobs
    rfm = jobs.customer_rfm(spark, sf001)
    seg = labels.rfm_segments(rfm, seeds=(42, 43))
    z = labels.standardize_rfm(rfm).join(seg, "CustomerId")
    cols = labels.Z_COLUMNS
    centres = {r.segment: [r[c] for c in cols] for r in z.groupBy("segment").agg(*[F.avg(c).alias(c) for c in cols]).collect()}
    assert sorted(centres) == [0, 1, 2]
    for r in z.collect():
        d = {k: sum((r[c] - v) ** 2 for c, v in zip(cols, cen)) for k, cen in centres.items()}
        assert d[r.segment] <= min(d.values()) + 1e-9
    risk = {r.segment: r.risk_score for r in labels.segment_risk(rfm.join(seg, "CustomerId")).collect()}
    assert risk[0] >= risk[1] >= risk[2]
    flags = labels.proxy_risk_labels(rfm, seg)
    flagged = {r.CustomerId for r in flags.where("is_high_risk = 1").collect()}
    assert flagged == {r.CustomerId for r in seg.where("segment = 0").collect()}
