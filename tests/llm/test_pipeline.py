"""Every stage of the corpus pipeline does its part on what the one before it kept."""

from pyspark.sql import functions as F

import corpus_pipeline
from scorecraft.llm.staging import staged


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns, name
        assert docs.where(F.length("text") != F.col("n_chars")).count() == 0
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert docs.count() > docs.select("doc_id").distinct().count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert tokens.count() == docs.count()
    wrong = tokens.join(docs.select("doc_id", F.sha2("text", 256).alias("digest")).distinct(), "doc_id").where("digest <> decoded_sha256")
    assert wrong.count() == 0
