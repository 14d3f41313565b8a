"""Where jobs keep their outputs: a folder under the cluster's shared checkpoint folder.

The root is read from the session (``spark.checkpoint.dir``, or the SparkContext's
checkpoint directory). Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession

def storage_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "scorecraft stores tables and models under spark.checkpoint.dir; "
            "set it to a folder every executor can reach")
    return root.rstrip("/")


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _tag(*parts: object) -> str:
    return hashlib.sha1("\n".join(map(str, parts)).encode()).hexdigest()[:12]


def input_files(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> list[str]:
    """Path, size and modification time of every file of the named tables in ``data_dir``."""
    found = []
    for table in tables:
        fs, path = _file_system(spark, f"{data_dir}/{table}.parquet")
        if fs.exists(path):
            files = fs.listFiles(path, True)
            while files.hasNext():
                f = files.next()
                found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return sorted(found)


def growing_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for outputs that are brought up to date as the tables in ``data_dir`` grow."""
    from scorecraft import __version__

    fs, path = _file_system(spark, data_dir)
    return "/".join([storage_root(spark), "scorecraft", __version__, _tag(fs.makeQualified(path)), *parts])


def dataset_dir(spark: SparkSession, data_dir: str, *parts: str, tables: Sequence[str] = ("payments",)) -> str:
    """A folder for outputs computed from ``tables`` of ``data_dir`` as they are now.

    Keyed by the files of these tables and the library version: once one of them changes,
    labels and training sets computed from it are no longer found and are computed again.
    Tables that an output does not depend on may change without effect.
    """
    return growing_dir(spark, data_dir, _tag(*input_files(spark, data_dir, tables)), *parts)


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _file_system(spark, path)
    return fs.exists(jpath)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if there is no such path."""
    fs, jpath = _file_system(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(jpath) if f.isDirectory()] if fs.exists(jpath) else []


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` as a whole, and not stopped on the way."""
    return exists(spark, f"{path}/_SUCCESS")


def ensure_utc(spark: SparkSession) -> None:
    """Wall-clock timestamps are compared and formatted as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
