"""Training jobs: raw log to a labelled customer table, then four candidates and a winner.

Layout under an output folder ``out``:

- ``ingest/clean``, ``ingest/quarantine``: the validated log and its rejects
- ``training/labels``: proxy labels, written once and reused by later runs
- ``training/customers`` (Parquet) and ``training/customers_csv`` (CSV with header)
- ``training/encoder``: preprocessing fitted on the whole customer table
- ``training/encoded``: (CustomerId, features, is_high_risk)
- ``models/<run_id>/<candidate>``: every fitted candidate, from clean transactions to probability

The run log lies elsewhere, as it outlives the data that a model was trained on: one row per
(run, candidate), appended, with the place of the stored model and whether it was kept.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft import storage
from scorecraft.columns import BEHAVIOUR_COLUMNS, CATEGORICAL_INPUTS, KEY, LABEL, MODEL_INPUTS, NUMERIC_INPUTS, RFM_COLUMNS
from scorecraft.operators import customer as cust
from scorecraft.operators import labels as lab
from scorecraft.operators import metrics, models
from scorecraft.operators.preprocess import CustomerEncoder, CustomerEncoderModel
from scorecraft.operators.ranks import with_total_before
from scorecraft.operators.split import stratified_split
from scorecraft.operators.transformers import CustomerFeatures
from scorecraft.sources import ingest

CUSTOMER_TABLE_COLUMNS = [KEY, *RFM_COLUMNS, LABEL, *BEHAVIOUR_COLUMNS]

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("model_path", T.StringType()),
    T.StructField("selected", T.BooleanType()),
])


def paths(out: str) -> dict:
    return {
        "clean": f"{out}/ingest/clean",
        "quarantine": f"{out}/ingest/quarantine",
        "labels": f"{out}/training/labels",
        "customers": f"{out}/training/customers",
        "customers_csv": f"{out}/training/customers_csv",
        "encoder": f"{out}/training/encoder",
        "encoded": f"{out}/training/encoded",
        "models": f"{out}/models",
    }


def labelled_customers(features: DataFrame, segments: DataFrame) -> DataFrame:
    """The customer table: key, RFM, proxy label, behaviour columns."""
    rfm = features.select(KEY, *RFM_COLUMNS)
    labels = lab.proxy_risk_labels(rfm, segments).select(KEY, LABEL)
    return features.join(labels, KEY).select(*CUSTOMER_TABLE_COLUMNS)


def prepare_training_data(spark: SparkSession, payments: DataFrame, out: str) -> DataFrame:
    """Validate and deduplicate the log, build the labelled customer table, fit and store
    the preprocessing and the encoded training set. Returns the stored customer table."""
    p = paths(out)
    clean = ingest.write_ingest(payments, p["clean"], p["quarantine"])
    features = cust.customer_features(clean).checkpoint(eager=True)
    if not storage.finished(spark, p["labels"]):
        segments = lab.rfm_segments(features.select(KEY, *RFM_COLUMNS))
        segments.write.mode("overwrite").parquet(p["labels"])
    segments = spark.read.parquet(p["labels"])
    table = labelled_customers(features, segments)
    table.write.mode("overwrite").parquet(p["customers"])
    customers = spark.read.parquet(p["customers"])
    customers.write.mode("overwrite").option("header", True).csv(p["customers_csv"])
    encoder = CustomerEncoder().fit(customers)
    encoder.write().overwrite().save(p["encoder"])
    encoder.transform(customers).select(KEY, "features", LABEL).write.mode("overwrite").parquet(p["encoded"])
    return customers


def ensure_prepared(spark: SparkSession, payments_fn, out: str) -> DataFrame:
    p = paths(out)
    if not storage.finished(spark, p["encoded"]):
        prepare_training_data(spark, payments_fn(), out)
    return spark.read.parquet(p["customers"])


def split_customers(customers: DataFrame, share: float = 0.2, seed: int = 42) -> DataFrame:
    return stratified_split(customers, LABEL, share, seed).checkpoint(eager=True)


def fit_candidate(name: str, encoder: CustomerEncoderModel, train: DataFrame, seed: int = 42, label: str = LABEL, key: str = KEY):
    """Fit one candidate on encoded training rows; returns (classifier, settings)."""
    encoded = models.with_label(encoder.transform(train), label).select(F.col(key).alias("id"), "features", "label").persist()
    try:
        est = models.candidate(name, encoded.count(), seed)
        return est.fit(encoded), models.candidate_params(est)
    finally:
        encoded.unpersist()


def evaluate(model: PipelineModel, test: DataFrame, key: str = KEY, label: str = LABEL) -> dict:
    scored = models.predict(model, test, key, label).persist()
    try:
        row = metrics.classification_metrics(scored, label).first()
        out = {k: float(row[k]) for k in ("accuracy", "precision", "recall", "f1")}
        out["roc_auc"] = metrics.roc_auc_value(scored, label)
    finally:
        scored.unpersist()
    return out


def compare_candidates(table: DataFrame, encoder: CustomerEncoder, out: str, run_log: str, before: Sequence[Transformer] = (),
                       key: str = KEY, label: str = LABEL, candidates: Sequence[str] = models.CANDIDATES, seed: int = 42) -> list[dict]:
    """Fit every candidate on the training split of ``table``, evaluate on the test split, choose the best.

    Preprocessing is fitted on the training split only. The best ROC AUC wins, the earlier
    candidate on a tie. Every candidate is stored under ``out`` as one pipeline: the steps
    ``before``, the fitted encoder, the classifier. The run's rows are appended to
    ``run_log`` last, so a logged model is always whole.
    """
    spark = table.sparkSession
    split = stratified_split(table, label, 0.2, seed, key).checkpoint(eager=True)
    train, test = (split.where(is_test).drop("is_test") for is_test in (~F.col("is_test"), F.col("is_test")))
    sizes = {"n_train": train.count(), "n_test": test.count(), "n_test_positive": test.where(F.col(label) == 1).count()}
    fitted = encoder.fit(train)
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]

    def run(name: str) -> dict:
        classifier, params = fit_candidate(name, fitted, train, seed, label, key)
        path = f"{out}/{run_id}/{name}"
        PipelineModel(stages=[*before, fitted, classifier]).write().overwrite().save(path)
        return {"run_id": run_id, "model": name, "params": params, "model_path": path, **sizes,
                "metrics": evaluate(PipelineModel(stages=[fitted, classifier]), test, key, label)}

    # the candidates are independent: their Spark jobs run side by side
    with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
        board = list(pool.map(run, candidates))
    auc = [float("-inf") if r["metrics"]["roc_auc"] is None else r["metrics"]["roc_auc"] for r in board]
    for i, row in enumerate(board):
        row["selected"] = i == auc.index(max(auc))
    spark.createDataFrame([tuple(row[f.name] for f in RUN_LOG_SCHEMA) for row in board], RUN_LOG_SCHEMA).write.mode("append").parquet(run_log)
    return board


def train_and_select_model(spark: SparkSession, customers: DataFrame, out: str, run_log: str,
                           candidates: Sequence[str] = models.CANDIDATES, seed: int = 42) -> DataFrame:
    """Train the candidates on labelled customers; returns the leaderboard.

    The stored pipelines start from clean transactions: they need these and a snapshot.
    """
    board = compare_candidates(customers, CustomerEncoder(), f"{paths(out)['models']}", run_log, [CustomerFeatures()], candidates=candidates, seed=seed)
    names = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    return spark.createDataFrame([(r["model"], *[r["metrics"][m] for m in names], r["selected"]) for r in board],
                                 f"model string, {', '.join(f'{m} double' for m in names)}, selected boolean")


def train_default_model(spark: SparkSession, table: DataFrame, out: str, run_log: str, features: Sequence[str] = MODEL_INPUTS,
                        labels: DataFrame | None = None, label: str = "defaulted") -> DataFrame:
    """Train the candidates on loans with observed outcomes and a chosen part of the model inputs.

    ``table`` has a row per LoanId with the model inputs as they stood when the loan was
    issued. ``labels`` (LoanId and a 0/1 column named by ``label``) may replace its own
    outcomes; loans without a label there take no part. Only the chosen features are
    encoded, so no other column can reach a model.
    """
    unknown = sorted(set(features) - set(MODEL_INPUTS))
    if unknown or not features:
        raise ValueError(f"no model inputs: {', '.join(unknown)}" if unknown else "choose at least one feature")
    if labels is not None:
        table = table.drop(label).join(labels.select("LoanId", label), "LoanId")
    encoder = CustomerEncoder(numericCols=[c for c in NUMERIC_INPUTS if c in features], categoricalCols=[c for c in CATEGORICAL_INPUTS if c in features])
    board = compare_candidates(table.where(F.col(label).isNotNull()), encoder, out, run_log, key="LoanId", label=label)
    names = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    rows = [(r["model"], len(set(features)), r["n_train"], r["n_test"], r["n_test_positive"], *[r["metrics"][m] for m in names], r["selected"]) for r in board]
    return spark.createDataFrame(rows, f"model string, n_features int, n_train long, n_test long, n_test_defaulted long, {', '.join(f'{m} double' for m in names)}, selected boolean")


def retrain_default_model(spark: SparkSession, table: DataFrame, out: str, comparisons: str, label: str = "defaulted") -> DataFrame:
    """Train on newer loans, and use the new model only if it does better on the newest.

    Loans are ordered by issue. The model in use stands on the first six tenths, the new one on
    the first eight; both are judged by the rest, which neither has seen. The comparison is
    appended to the table ``comparisons``. Its latest row in use names the model to score with,
    so the switch is a single write, and every replaced model can be restored.
    """
    order = table.withColumns({"all": F.lit(0), "one": F.lit(1)})
    ranked = with_total_before(order, "all", ["issued_at", "LoanId"], "one").drop("all", "one").checkpoint(eager=True)
    n = ranked.count()
    judged = ranked.where(F.col("before") >= 8 * n // 10)
    seen = judged.agg(F.count("*").alias("n"), F.coalesce(F.sum(label), F.lit(0)).alias("bad")).first()

    def fitted(role: str, size: int) -> dict:
        own = ranked.where(F.col("before") < size)
        board = compare_candidates(own.drop("before"), CustomerEncoder(), f"{out}/{role}", f"{out}/run_log", key="LoanId", label=label)
        kept = next(r for r in board if r["selected"])
        auc = evaluate(PipelineModel.load(kept["model_path"]), judged, "LoanId", label)["roc_auc"]
        return {"role": role, "model": kept["model"], "n_train": size, "trained_until": own.agg(F.max("issued_at")).first()[0],
                "n_judged": seen.n, "n_judged_defaulted": int(seen.bad), "roc_auc": auc, "model_path": kept["model_path"], "run_id": kept["run_id"]}

    current, new = fitted("current", 6 * n // 10), fitted("new", 8 * n // 10)
    better = None not in (current["roc_auc"], new["roc_auc"]) and new["roc_auc"] > current["roc_auc"]
    columns = "role string, model string, n_train long, trained_until timestamp_ntz, n_judged long, n_judged_defaulted long, roc_auc double, model_path string, run_id string, in_use boolean"
    rows = spark.createDataFrame([(*current.values(), not better), (*new.values(), better)], columns)
    rows.coalesce(1).write.mode("append").parquet(comparisons)
    return rows.drop("model_path", "run_id")


def model_in_use(spark: SparkSession, comparisons: str) -> PipelineModel:
    """The model that the latest comparison left in use."""
    return PipelineModel.load(spark.read.parquet(comparisons).where("in_use").orderBy(F.desc("run_id")).first().model_path)


def cross_fitted(table: DataFrame, kept: PipelineModel, name: str, label: str = "defaulted", groups: int = 5, seed: int = 42) -> DataFrame:
    """LoanId and ``p``, its default probability from fits on other customers' loans only.

    Borrowers are dealt into ``groups``. For each, candidate ``name`` is fitted anew on the
    others, with the features of the ``kept`` model and preprocessing of its own.
    """
    dealt = table.withColumn("group", F.pmod(F.xxhash64(KEY), F.lit(groups))).checkpoint(eager=True)
    encoder = CustomerEncoder(numericCols=kept.stages[0].numeric, categoricalCols=kept.stages[0].categorical)

    def scores(group: int) -> DataFrame:
        train = dealt.where(F.col("group") != group)
        fitted = encoder.fit(train)
        classifier, _ = fit_candidate(name, fitted, train, seed, label, "LoanId")
        return models.predict(PipelineModel(stages=[fitted, classifier]), dealt.where(F.col("group") == group), "LoanId").select("LoanId", F.col("probability").alias("p"))

    present = sorted(r.group for r in dealt.select("group").distinct().collect())
    with ThreadPoolExecutor(max_workers=groups) as pool:
        return reduce(DataFrame.unionByName, pool.map(scores, present))


def selected_path(spark: SparkSession, run_log: str, under: str = "") -> str | None:
    """Where the model lies that the latest run kept; only runs that stored their models ``under`` a folder count."""
    if not storage.finished(spark, run_log):
        return None
    kept = spark.read.parquet(run_log).where(F.col("selected") & F.col("model_path").startswith(under)).orderBy(F.desc("run_id")).first()
    return kept and kept.model_path
