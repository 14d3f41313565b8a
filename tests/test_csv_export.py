"""CSV exports of the payment log. All payments here are made up for the tests."""

import csv

import pytest

from scorecraft import jobs
from scorecraft.columns import REQUIRED_FIELDS
from scorecraft.sources import ingest, readers
from scorecraft.sources.schemas import CLEAN_PAYMENTS_SCHEMA, PAYMENTS_SCHEMA

COLUMNS = [f.name for f in PAYMENTS_SCHEMA.fields]


def payment(number, **changed):
    row = {c: f"{c}_{number}" for c in REQUIRED_FIELDS} | {
        "Amount": "0.1", "Value": "1234567.890123", "TransactionStartTime": "2025-01-02T03:04:05Z", "PricingStrategy": "2",
        "FraudResult": "0", "loaded_at": "2025-01-02 03:04:05.123456"}
    return row | changed


def write(path, rows, columns, **options):
    path.mkdir(exist_ok=True)
    with open(path / f"part-{len(list(path.iterdir()))}.csv", "w", newline="", encoding="utf-8") as f:
        writer = csv.DictWriter(f, columns, extrasaction="ignore", lineterminator="\n", **options)
        writer.writeheader()
        writer.writerows(rows)


ODD = ['a, "b" and c', "back\\slash\\", "two\nlines\n", "  outer spaces ", "'quoted'", "naïve \U0001f600", "\"", "NAN", "# N/A", "x\r\ny"]


@pytest.mark.parametrize("columns", [COLUMNS, COLUMNS[::-1], ["Branch", *COLUMNS[5:], "Comment", *COLUMNS[:5]]])
def test_columns_are_found_by_name(spark, tmp_path, columns):
    rows = [payment(i, ProductCategory=text, Branch="x") for i, text in enumerate(ODD)]
    write(tmp_path / "csv", rows[:5], columns)
    write(tmp_path / "csv", rows[5:], columns, quoting=csv.QUOTE_ALL)
    found = {r.TransactionId: r for r in readers.read_payments_csv(spark, f"{tmp_path}/csv").collect()}
    assert {r["TransactionId"]: r["ProductCategory"] for r in rows} == {i: r.ProductCategory for i, r in found.items()}
    one = found["TransactionId_3"]
    assert (one.Amount, one.Value, one.FraudResult, one.loaded_at.microsecond, list(one.asDict())) == (0.1, 1234567.890123, 0, 123456, COLUMNS)


def test_null_texts(spark, tmp_path):
    write(tmp_path / "csv", [payment(i, ChannelId=text, Amount=text) for i, text in enumerate([*readers.NULL_TEXTS, ""])], COLUMNS)
    rows = readers.read_payments_csv(spark, f"{tmp_path}/csv").collect()
    assert len(rows) == 19 and {(r.ChannelId, r.Amount) for r in rows} == {(None, None)}


def test_absent_columns_are_named(spark, tmp_path):
    write(tmp_path / "csv", [payment(1)], [c for c in COLUMNS if c != "ChannelId"])
    with pytest.raises(ValueError, match="no column ChannelId"):
        readers.read_payments_csv(spark, f"{tmp_path}/csv")
    spark.range(1).write.parquet(f"{tmp_path}/payments.parquet")
    with pytest.raises(ValueError, match="no column TransactionId, AccountId"):
        jobs.ingest_payments(spark, str(tmp_path))


def test_optional_columns_may_be_absent(spark, tmp_path):
    write(tmp_path / "csv", [payment(1)], REQUIRED_FIELDS)
    row = readers.read_payments_csv(spark, f"{tmp_path}/csv").first()
    assert (row.PricingStrategy, row.FraudResult, row.loaded_at) == (None, None, None)


def test_an_export_ingests_like_the_table(spark, sf001, tmp_path):
    log = jobs.raw_payments(spark, sf001)
    log.select(*[log[c].cast("string") for c in reversed(log.columns)]).repartition(3).write.options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{tmp_path}/csv")
    found = jobs.ingest_csv_export(spark, f"{tmp_path}/csv", f"{tmp_path}/out")
    table = jobs.ingest_payments(spark, sf001)
    raw_times = log.select("TransactionStartTime").distinct().where("TransactionStartTime = 'N/A'").count()
    assert raw_times and found.exceptAll(table).count() == table.exceptAll(found).count() == 0
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == jobs.quarantine_payments(spark, sf001).count()


def test_an_empty_log_has_no_clean_rows(spark, tmp_path):
    clean = ingest.write_ingest(spark.createDataFrame([], PAYMENTS_SCHEMA), f"{tmp_path}/clean", f"{tmp_path}/quarantine")
    assert clean.collect() == [] and clean.schema == CLEAN_PAYMENTS_SCHEMA
