"""From raw documents to tokens for training: the stages of the corpus pipeline.

Every stage takes the session, the documents that the stage before it kept, and the data
folder. All but the last return documents with the columns of the documents table. The
last returns their token ids. ``run`` writes each stage's result to the cluster's shared
folder and reads it back for the next one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm.jobs import tokenizer_path
from scorecraft.llm.mixing import mixed_documents
from scorecraft.llm.repeated_passages import cut_repeated_passages
from scorecraft.llm.similarity_join import without_near_copies
from scorecraft.llm.staging import staged
from scorecraft.llm.tokens import decode, encode
from scorecraft.llm.toxicity import fit_toxicity, labelled_documents, score_toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier finds more likely clean than toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    toxic = score_toxicity(docs, fit_toxicity(labelled_documents(docs, labels))).where("score >= 0.5")
    return docs.join(toxic.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs).select(*docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that earlier documents have. Texts that lose nothing stay as they are."""
    cut = cut_repeated_passages(docs).where("n_removed > 0").select("doc_id", "kept_text")
    text = F.coalesce("kept_text", "text")
    return docs.join(cut, "doc_id", "left").where("kept_text is null or kept_text <> ''").withColumn(
        "n_chars", F.when(F.col("kept_text").isNull(), F.col("n_chars")).otherwise(F.char_length("kept_text").cast("long"))).withColumn("text", text).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in their target weights; a document that the mix takes twice is there twice."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    path = tokenizer_path()
    decoded = decode(encode(docs, path), path)
    return decoded.select("doc_id", "n_tokens", "ids", F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_passages),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
