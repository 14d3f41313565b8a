"""One job per corpus operator over the tables of a data folder: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm.archives import read_archives, write_archives
from scorecraft.llm.exact_search import exact_top_k
from scorecraft.llm.fingerprints import compare_versions
from scorecraft.llm.mixing import mix_sources
from scorecraft.llm.repeated_passages import cut_repeated_passages
from scorecraft.llm.secret_scan import find_secrets
from scorecraft.llm.sharding import sharded
from scorecraft.llm.similarity_join import ngram_jaccard_join
from scorecraft.llm.spelling_variants import group_variants, word_counts
from scorecraft.llm.staging import new_folder, staged
from scorecraft.llm.tokens import decode, encode
from scorecraft.llm.toxicity import fit_toxicity, labelled_documents, score_toxicity
from scorecraft.llm.vector_codes import compress


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return ngram_jaccard_join(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that 50-word passages of earlier documents take from each document."""
    cut = cut_repeated_passages(documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in 40 written shards of equal row counts."""
    text = F.coalesce("row.text", F.lit(""))
    return sharded(documents(spark, data_dir), 40).select(
        "row.doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited version, and how alike they and its neighbour are."""
    return compare_versions(documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for one vector in fifty, on components in steps of 1/256."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    steps = F.transform("embedding", lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * 256).cast("double")))
    return exact_top_k(rows.select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mix_sources(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_path()
    return decode(encode(documents(spark, data_dir), path), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scores = score_toxicity(docs, fit_toxicity(labelled_documents(docs, labels)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back."""
    path = new_folder(spark, "archives")
    manifest = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archives(manifest, path).drop("url", "html")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all vectors in steps of 1/4096, with their error and that of their label."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    steps = F.transform("embedding", lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * 4096).cast("double")))
    codes, books = compress(rows.select("vec_id", steps.alias("vector")))
    labelled = staged(codes.join(rows.select("vec_id", "label"), "vec_id"), "vector-codes")
    totals = staged(labelled.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return labelled.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document: counts and digest of the plain patterns, and all spans."""
    def spans(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start.cast("string"), f.end.cast("string"))), ",")

    plain = F.filter("findings", lambda f: f.kind != "literal")
    counts = [F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return find_secrets(documents(spark, data_dir)).select(
        "doc_id", *counts, F.sha2(spans(plain), 256).alias("base_sha256"), spans(F.col("findings")).alias("spans"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the corpus with their near words, and the more frequent form that each is likely a variant of."""
    return group_variants(word_counts(documents(spark, data_dir)))
