"""Runnable jobs: each takes a session and the folder holding the raw tables.

``data_dir`` holds ``payments.parquet``, ``accounts.parquet`` and
``score_requests.parquet``. Jobs that store tables or models put them under
``storage.dataset_dir``; jobs that need a trained model train one if none is stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft import storage
from scorecraft.columns import KEY, LABEL, MODEL_INPUTS
from scorecraft.operators import customer as cust
from scorecraft.operators import labels as lab
from scorecraft.operators import credit_policy, explain, loans, metrics, models, monitoring, profiling, scorecard, selection
from scorecraft.operators import woe_scorecard as scorecard_points
from scorecraft.operators.split import stratified_folds
from scorecraft.operators.preprocess import CustomerEncoder, CustomerEncoderModel, conform_features
from scorecraft.plans import scoring, training
from scorecraft.streaming import payments as pay_stream
from scorecraft.streaming import requests as req_stream
from scorecraft.sources import accounts, ingest, readers
from scorecraft.sources import requests as req


LOAN_TABLES = ("payments", "loans", "repayments")


def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    storage.ensure_utc(spark)
    return readers.read_payments(spark, _table(data_dir, "payments"))


def raw_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    storage.ensure_utc(spark)
    return readers.read_accounts(spark, _table(data_dir, "accounts"))


def raw_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    storage.ensure_utc(spark)
    return readers.read_score_requests(spark, _table(data_dir, "score_requests"))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_payments(raw_payments(spark, data_dir))


# ---------------------------------------------------------------- ingest

def ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean log and quarantine tables; return the clean log as written."""
    out = storage.dataset_dir(spark, data_dir, "ingest")
    return ingest.write_ingest(raw_payments(spark, data_dir), f"{out}/clean", f"{out}/quarantine")


def ingest_csv_export(spark: SparkSession, export: str, out: str) -> DataFrame:
    """The same from headed CSV files at ``export``, written under ``out``."""
    storage.ensure_utc(spark)
    return ingest.write_ingest(readers.read_payments_csv(spark, export), f"{out}/clean", f"{out}/quarantine")


def quarantine_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.quarantine_payments(raw_payments(spark, data_dir))


# ---------------------------------------------------------------- customer features

def snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.snapshot_time(clean(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_rfm(clean(spark, data_dir))


def rfm_calendar_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_rfm(clean(spark, data_dir), calendar=True)


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.behaviour_features(clean(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_features(clean(spark, data_dir))


def mean_abs_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.mean_abs_amount(clean(spark, data_dir))


def point_in_time_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.point_in_time_rfm(clean(spark, data_dir))


# ---------------------------------------------------------------- profiling of the raw log

def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_profile(raw_payments(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_profile(raw_payments(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_share(raw_payments(spark, data_dir), "ProductCategory")


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_share(raw_payments(spark, data_dir), "ChannelId")


def fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(raw_payments(spark, data_dir), "FraudResult")


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.amount_histogram(raw_payments(spark, data_dir))


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.amount_density(raw_payments(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.hourly_volume(raw_payments(spark, data_dir))


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.weekday_volume(raw_payments(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(raw_payments(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.amount_outliers(raw_payments(spark, data_dir))


# ---------------------------------------------------------------- monitoring

def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.duplicate_transactions(raw_payments(spark, data_dir))


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.fraud_rate_by_category(clean(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.approx_distinct_customers(clean(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.approx_amount_quantiles(clean(spark, data_dir))


# ---------------------------------------------------------------- accounts and scorecard

def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_current(raw_accounts(spark, data_dir))


def account_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the account register into the account table; return the current records."""
    path = storage.growing_dir(spark, data_dir, "accounts")
    table = accounts.upsert_account_table(spark, raw_accounts(spark, data_dir), path)
    return accounts.current_accounts(table)


def basic_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.basic_variables(clean(spark, data_dir), current_accounts(spark, data_dir))


def rfms_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.rfms_by_category(clean(spark, data_dir))


def log_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.log_monetary(customer_features(spark, data_dir))


def risk_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.risk_rule_flags(clean(spark, data_dir))


# ---------------------------------------------------------------- proxy labels

def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.standardize_rfm(customer_rfm(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.rfm_segments(customer_rfm(spark, data_dir))


def _out(spark: SparkSession, data_dir: str) -> str:
    return storage.dataset_dir(spark, data_dir)


def stored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments from the training job, clustering once if none are stored."""
    out = _out(spark, data_dir)
    training.ensure_prepared(spark, lambda: raw_payments(spark, data_dir), out)
    return spark.read.parquet(training.paths(out)["labels"])


def proxy_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.proxy_risk_labels(customer_rfm(spark, data_dir), stored_labels(spark, data_dir))


# ---------------------------------------------------------------- preprocessing

def prepared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.ensure_prepared(spark, lambda: raw_payments(spark, data_dir), _out(spark, data_dir))


def fitted_encoder(spark: SparkSession, data_dir: str) -> CustomerEncoderModel:
    prepared_customers(spark, data_dir)
    return CustomerEncoderModel.load(training.paths(_out(spark, data_dir))["encoder"])


def conform(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_features(customer_features(spark, data_dir))


def _fitted_on_features(spark: SparkSession, data_dir: str):
    """The customer feature table (materialised once) and an encoder fitted on it."""
    table = conform(spark, data_dir).checkpoint(eager=True)
    return table, CustomerEncoder().fit(table)


def numeric_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    table, enc = _fitted_on_features(spark, data_dir)
    return table.select(KEY, *enc.imputed_numeric())


def numeric_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    table, enc = _fitted_on_features(spark, data_dir)
    return table.select(KEY, *enc.scaled_numeric())


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    table, enc = _fitted_on_features(spark, data_dir)
    return table.select(KEY, *enc.imputed_categorical())


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    table, enc = _fitted_on_features(spark, data_dir)
    ind = enc.indicators()
    names = [n for n in enc.feature_names() if "=" in n]
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), v.alias("value")) for n, v in zip(names, ind)])
    return table.select(KEY, F.inline(pairs))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoder on the customer feature table (stored for scoring) and apply it."""
    table = customer_features(spark, data_dir).checkpoint(eager=True)
    enc = CustomerEncoder().fit(table)
    enc.write().overwrite().save(storage.dataset_dir(spark, data_dir, "design", "encoder"))
    return enc.design_matrix(table)


# ---------------------------------------------------------------- training

def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.prepare_training_data(spark, raw_payments(spark, data_dir), _out(spark, data_dir))


def run_log_path(spark: SparkSession, data_dir: str, models_of: str = "risk") -> str:
    return storage.growing_dir(spark, data_dir, "run_log", models_of)


def train_and_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.train_and_select_model(spark, prepared_customers(spark, data_dir), _out(spark, data_dir), run_log_path(spark, data_dir))


def model_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of every training run so far (training once if none has run yet)."""
    path = run_log_path(spark, data_dir)
    if not storage.finished(spark, path):
        train_and_select_model(spark, data_dir)
    return spark.read.parquet(path)


def scoring_path(spark: SparkSession, data_dir: str, under: str = "") -> str:
    """Where the model in use lies: the one that the latest training run kept. Trains if there is none."""
    log = run_log_path(spark, data_dir)
    if training.selected_path(spark, log, under) is None:
        train_and_select_model(spark, data_dir)
    return training.selected_path(spark, log, under)


def scoring_pipeline(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The model in use as one pipeline from clean transactions to probability."""
    return PipelineModel.load(scoring_path(spark, data_dir))


def selected_model(spark: SparkSession, data_dir: str, of_this_log: bool = False) -> PipelineModel:
    """The model in use, from customer features to probability.

    Payments that arrived since do not make it invalid. With ``of_this_log``, it must have
    been trained on the payments as they are now.
    """
    path = scoring_path(spark, data_dir, _out(spark, data_dir) if of_this_log else "")
    return PipelineModel(stages=PipelineModel.load(path).stages[1:])


def _fit_single(spark: SparkSession, data_dir: str, name: str):
    """Fit one candidate on the stored design matrix's training split and store it."""
    out = _out(spark, data_dir)
    prepared_customers(spark, data_dir)
    encoded = spark.read.parquet(training.paths(out)["encoded"])
    split = training.split_customers(encoded)
    train = models.with_label(split.where(~F.col("is_test")))
    est = models.candidate(name, train.count(), row_id=KEY)
    model = est.fit(train)
    model.write().overwrite().save(f"{training.paths(out)['models']}/single/{name}")
    return model, split


def _fit_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    model, split = _fit_single(spark, data_dir, name)
    return models.predict(model, split.where(F.col("is_test"))).select(KEY, "probability", "prediction")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_one(spark, data_dir, "logistic_regression")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_one(spark, data_dir, "random_forest")


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_one(spark, data_dir, "gradient_boosting")


def fit_deep_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_one(spark, data_dir, "boosted_trees_deep")


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted probabilities of the test customers against their labels, by decile."""
    model = selected_model(spark, data_dir, of_this_log=True)
    split = training.split_customers(prepared_customers(spark, data_dir))
    return metrics.calibration_table(models.predict(model, split.where("is_test")))


# ---------------------------------------------------------------- observed loans

def loan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    storage.ensure_utc(spark)
    return loans.loan_outcomes(readers.read_loans(spark, _table(data_dir, "loans")), readers.read_repayments(spark, _table(data_dir, "repayments")))


def loan_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.loan_training_set(clean(spark, data_dir), loan_outcomes(spark, data_dir))


def train_default_model(spark: SparkSession, data_dir: str, features: Sequence[str] = MODEL_INPUTS, labels: DataFrame | None = None) -> DataFrame:
    """Train on observed loan defaults, with what was known of the borrower before each loan."""
    out = storage.dataset_dir(spark, data_dir, "default_models", tables=LOAN_TABLES)
    return training.train_default_model(spark, loan_training_set(spark, data_dir), out, run_log_path(spark, data_dir, "default"), features, labels)


def retrain_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    out = storage.dataset_dir(spark, data_dir, "retrained", tables=LOAN_TABLES)
    return training.retrain_default_model(spark, loan_training_set(spark, data_dir), out, storage.growing_dir(spark, data_dir, "run_log", "retrained"))


def weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.weight_of_evidence(loan_training_set(spark, data_dir))


def proxy_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.proxy_label_check(proxy_risk_labels(spark, data_dir), loan_outcomes(spark, data_dir))


def decision_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and store the decision on every past loan; sum up what each risk band repaid."""
    model, out = selected_model(spark, data_dir), storage.dataset_dir(spark, data_dir, "decisions", "loans", tables=LOAN_TABLES)
    outcomes = loan_outcomes(spark, data_dir)
    decided = loans.replayed_decisions(model, loans.loan_training_set(clean(spark, data_dir), outcomes), outcomes)
    decided.write.mode("overwrite").parquet(out)
    return loans.decision_backtest(spark.read.parquet(out))


def scored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past loan with its outcome and ``p``, the default probability from other customers' loans. Stored."""
    log = run_log_path(spark, data_dir, "default")
    out = storage.dataset_dir(spark, data_dir, "default_models", tables=LOAN_TABLES)
    if training.selected_path(spark, log, out) is None:
        train_default_model(spark, data_dir)
    kept = training.selected_path(spark, log, out)
    run_id, name = kept.split("/")[-2:]
    path = storage.dataset_dir(spark, data_dir, "default_probabilities", f"{run_id}-{name}", tables=LOAN_TABLES)
    if not storage.finished(spark, path):
        p = training.cross_fitted(loan_training_set(spark, data_dir), PipelineModel.load(kept), name)
        loan_outcomes(spark, data_dir).join(p, "LoanId").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def woe_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the points table, with the ROC AUC of a trial fit on loans kept out of it."""
    table = loan_training_set(spark, data_dir).checkpoint(eager=True)
    out = storage.dataset_dir(spark, data_dir, "scorecard", tables=LOAN_TABLES)
    spark.createDataFrame([(scorecard_points.held_out_auc(table),)], "held_out_auc double").write.mode("overwrite").parquet(f"{out}/quality")
    scorecard_points.fit_scorecard(table).coalesce(1).write.mode("overwrite").parquet(f"{out}/points")
    return spark.read.parquet(f"{out}/points")


def approval_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit_policy.approval_cutoffs(scored_loans(spark, data_dir))


def score_swap_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit_policy.score_swap_set(scored_loans(spark, data_dir), raw_accounts(spark, data_dir))


def portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    storage.ensure_utc(spark)
    return credit_policy.portfolio_at_risk(readers.read_loans(spark, _table(data_dir, "loans")), readers.read_repayments(spark, _table(data_dir, "repayments")))


def band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every customer at each month start, store the ratings, and count the moves between bands."""
    path = storage.dataset_dir(spark, data_dir, "ratings")
    credit_policy.ratings(selected_model(spark, data_dir), clean(spark, data_dir)).write.mode("overwrite").parquet(path)
    return credit_policy.band_migration(spark.read.parquet(path))


# ---------------------------------------------------------------- scoring

def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer at the training snapshot and write the decisions table."""
    pipeline = scoring_pipeline(spark, data_dir)
    cl = clean(spark, data_dir)
    snapshot = cl.agg(F.max("TransactionStartTime")).first()[0]
    out = storage.dataset_dir(spark, data_dir, "decisions", "customers")
    scoring.score_customers(pipeline, cl, snapshot).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def score_new_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the transactions that requests carry, as a log that the model never saw.

    Nothing but the stored pipeline, the transactions and their latest time is used.
    """
    log = req.requested_log(raw_score_requests(spark, data_dir)).checkpoint(eager=True)
    snapshot = log.agg(F.max("TransactionStartTime")).first()[0] or dt.datetime(1970, 1, 1)
    return scoring.score_log(scoring_pipeline(spark, data_dir), log, snapshot)


def score_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-band summary of the customer decisions (scoring them if not yet stored)."""
    path = storage.dataset_dir(spark, data_dir, "decisions", "customers")
    table = spark.read.parquet(path) if storage.finished(spark, path) else score_customers(spark, data_dir)
    return scoring.score_band_summary(table)


# ---------------------------------------------------------------- scoring requests

def flatten_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.flatten_requests(raw_score_requests(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.validate_requests(raw_score_requests(spark, data_dir))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = req.valid_transactions(raw_score_requests(spark, data_dir))
    return scoring.request_features(rows).drop("received_at")


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored requests in one run; write decisions and rejections as tables."""
    model = selected_model(spark, data_dir)
    decided, rejected = scoring.score_requests(model, raw_score_requests(spark, data_dir))
    out = storage.dataset_dir(spark, data_dir, "decisions", "requests_batch", tables=("score_requests",))
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    decided.write.mode("overwrite").parquet(f"{out}/decisions")
    return spark.read.parquet(f"{out}/decisions")


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the credit scores of the stored requests have moved from those of the training customers."""
    return monitoring.score_stability(score_customers(spark, data_dir), score_requests_batch(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str, later: DataFrame | None = None) -> DataFrame:
    """How far the inputs of ``later`` (by default those of the stored requests) are from the training customers'."""
    return monitoring.feature_drift(customer_features(spark, data_dir), request_features(spark, data_dir) if later is None else later)


# ---------------------------------------------------------------- streams

def payment_stream_state(spark: SparkSession, data_dir: str) -> pay_stream.PaymentState:
    """Run the payment stream over the landed log (the payments file of ``data_dir``)."""
    storage.ensure_utc(spark)
    root = storage.growing_dir(spark, data_dir, "stream", "payments")
    # As a pattern, the path may be a single file or a folder of part files.
    source = pay_stream.read_payment_stream(spark, f"{data_dir}/payments.parque[t]")
    return pay_stream.run_payment_stream(spark, source, f"{root}/tables", f"{root}/checkpoint")


def stream_ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_stream_state(spark, data_dir).clean()


def incremental_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_stream_state(spark, data_dir).customer_features()


def daily_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_stream_state(spark, data_dir).daily_spend()


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the landed requests as a stream with the model in use.

    The stream and its decisions belong to one training run. Once a later run has kept
    another model, all requests are decided anew, as in a batch run.
    """
    storage.ensure_utc(spark)
    model = selected_model(spark, data_dir)
    run_id, name = scoring_path(spark, data_dir).split("/")[-2:]
    root = storage.growing_dir(spark, data_dir, "stream", "requests", f"{run_id}-{name}")
    source = req_stream.read_request_stream(spark, f"{data_dir}/score_requests.parque[t]")
    out = req_stream.run_request_stream(spark, source, model, f"{root}/tables", f"{root}/checkpoint")
    return out.decisions.read().select(*scoring.REQUEST_DECISION_COLUMNS)


# ---------------------------------------------------------------- explanations

def refusal_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """What counted against every applicant whom the stored requests' scoring refused as high risk."""
    model = selected_model(spark, data_dir)
    refused = score_requests_batch(spark, data_dir).where("risk_category = 'High'").select("request_id", F.col("customer_id").alias(KEY))
    inputs = request_features(spark, data_dir).join(refused, ["request_id", KEY]).withColumn("application", F.to_json(F.struct("request_id", KEY))).checkpoint(eager=True)
    encoder, classifier = model.stages
    names = encoder.feature_names()
    encoded = encoder.transform(inputs).select("application", "features")
    if isinstance(classifier, models.LogisticRegressionModel):
        split = training.split_customers(prepared_customers(spark, data_dir))
        parts = explain.explain_linear(classifier, encoded, encoder.transform(split.where("not is_test")).select("features"), names, "application")
    else:
        parts = explain.explain_trees(spark, classifier, encoded, names, storage.growing_dir(spark, data_dir, "explain", "requests"), "application")
    return explain.reasons_against(parts, inputs, "application").join(inputs.select("application", "request_id", F.col(KEY).alias("customer_id")), "application").select(
        "request_id", "customer_id", "reason_rank", "feature", "value", "text_value", "contribution")


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic candidate's weights on the design-matrix inputs, ranked by size."""
    model, _ = _fit_single(spark, data_dir, "logistic_regression")
    names = fitted_encoder(spark, data_dir).feature_names()
    return models.rank_coefficients(spark, names, [float(v) for v in model.coefficients])


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributions of the selected model's raw output for every customer."""
    pipe = selected_model(spark, data_dir, of_this_log=True)
    encoder, clf = pipe.stages[0], pipe.stages[1]
    customers = prepared_customers(spark, data_dir)
    encoded = encoder.transform(customers).select(KEY, "features")
    names = encoder.feature_names()
    if isinstance(clf, models.LogisticRegressionModel):
        split = training.split_customers(customers)
        train = encoder.transform(split.where(~F.col("is_test"))).select("features")
        return explain.explain_linear(clf, encoded, train, names)
    scratch = storage.dataset_dir(spark, data_dir, "explain", "model")
    return explain.explain_trees(spark, clf, encoded, names, scratch)


# ---------------------------------------------------------------- variable selection and tuning

def scorecard_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Prepared scorecard candidates with the proxy label, split as training is."""
    cl = clean(spark, data_dir)
    table = selection.scorecard_table(
        scorecard.basic_variables(cl, current_accounts(spark, data_dir)), scorecard.rfms_by_category(cl))
    cols = selection.BASIC_COLUMNS + selection.category_columns()
    labelled = table.join(stored_labels_as_flags(spark, data_dir), KEY).checkpoint(eager=True)
    split = training.split_customers(labelled)
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where(F.col("is_test")).drop("is_test")
    prepare = selection.fit_candidate_preparation(train, cols)
    return prepare(train).checkpoint(eager=True), prepare(test).checkpoint(eager=True), cols


def stored_labels_as_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_customers(spark, data_dir).select(KEY, LABEL)


def bic_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stepwise search and store its steps for later comparisons."""
    train, _, cols = scorecard_split(spark, data_dir)
    steps = selection.bic_selection(spark, train, cols)
    path = storage.dataset_dir(spark, data_dir, "selection", "bic", tables=("payments", "accounts"))
    steps.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, cols = scorecard_split(spark, data_dir)
    path = storage.dataset_dir(spark, data_dir, "selection", "bic", tables=("payments", "accounts"))
    steps = (spark.read.parquet(path) if storage.finished(spark, path)
             else selection.bic_selection(spark, train, cols))
    chosen = [r.feature for r in steps.orderBy("step").collect()]
    sets = {"base_score_only": ["basic_score"], "all_variables": cols, "bic_selected": chosen}
    return selection.compare_feature_sets(spark, train, test, sets)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the logistic candidate by 3-fold stratified cross-validation on the training split."""
    out = _out(spark, data_dir)
    prepared_customers(spark, data_dir)
    encoded = spark.read.parquet(training.paths(out)["encoded"])
    split = training.split_customers(encoded)
    train = stratified_folds(split.where(~F.col("is_test")).drop("is_test"), folds=3)
    return selection.grid_search(spark, train)
