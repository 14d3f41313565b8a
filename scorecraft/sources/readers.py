"""Readers for the raw tables, always with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.columns import REQUIRED_FIELDS
from scorecraft.sources.schemas import (
    ACCOUNTS_SCHEMA,
    LOANS_SCHEMA,
    PAYMENTS_SCHEMA,
    REPAYMENTS_SCHEMA,
    SCORE_REQUESTS_SCHEMA,
)

#: Texts that mean a missing value in CSV exports, as an empty field does.
NULL_TEXTS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def require_columns(path: str, found: Sequence[str], required: Sequence[str] = REQUIRED_FIELDS) -> None:
    missing = [c for c in required if c not in found]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """The raw payment log as delivered. An absent required column is an error that names it."""
    require_columns(path, spark.read.parquet(path).columns)
    return spark.read.schema(PAYMENTS_SCHEMA).parquet(path)


def read_payments_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw payment log from CSV exports with a header line.

    Columns are found by name: their order does not matter, others are ignored, and an
    absent required one is an error that names it. All files of a folder must have the same
    header. Empty fields and ``NULL_TEXTS`` are null; other texts arrive unchanged, line
    breaks within quotes included. A number or load time that does not parse is null.

    As a line break may be part of a value, a file is read by one task. Large exports
    should come as many files.
    """
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', enforceSchema=False, maxCharsPerColumn=-1)
    header = reader.csv(path).columns
    require_columns(path, header)
    texts = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).csv(path)

    def typed(field: T.StructField):
        if field.name not in header:
            return F.lit(None).cast(field.dataType).alias(field.name)
        text = F.col(f"`{field.name}`")
        return F.when((text != "") & ~text.isin(NULL_TEXTS), text).try_cast(field.dataType).alias(field.name)

    return texts.select(*map(typed, PAYMENTS_SCHEMA.fields))


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ACCOUNTS_SCHEMA).parquet(path)


def read_score_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORE_REQUESTS_SCHEMA).parquet(path)


def read_loans(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOANS_SCHEMA).parquet(path)


def read_repayments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPAYMENTS_SCHEMA).parquet(path)
