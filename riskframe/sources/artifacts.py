"""Saved artefacts: models with metadata, run logs, cut-off and trial tables.

Artefacts live in folders any executor can reach (normally below the
checkpoint folder).  Paths are checked through the Hadoop file system of the
session, so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from datetime import datetime, timezone
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` when ``path`` does not exist."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries directly inside ``path``."""
    fs, hpath = _fs_path(spark, path)
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(hpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (metadata sidecars) through the session's file system."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_whole(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that readers see whole or not at all."""
    folder, _, name = path.rpartition("/")
    part = f"{folder}/.{name}.{uuid.uuid4().hex}"  # Spark's readers skip names with a leading dot
    write_text(spark, part, text)
    fs, source = _fs_path(spark, part)
    if not fs.rename(source, _fs_path(spark, path)[1]):
        # Another run stored the same entry first.
        fs.delete(source, False)


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())


RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("seed", T.LongType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("val_rows", T.LongType()),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    ]
)


def append_run_record(
    spark: SparkSession,
    log_path: str,
    *,
    model_name: str,
    dataset: str,
    seed: int,
    train_rows: int,
    val_rows: int,
    metrics: dict[str, float],
    params: dict[str, object],
    extra: dict[str, object] | None = None,
) -> dict:
    """Append one training-run record; earlier records are never rewritten.

    Metrics are rounded to 6 dp and scalar parameters stored as text.  Fields
    in ``extra`` override same-named fields of the record (or entries of the
    metrics / params maps when the name is not a top-level field).
    """
    record = {
        "model_name": model_name,
        "dataset": dataset,
        "saved_at": datetime.now(timezone.utc).replace(tzinfo=None),
        "seed": int(seed),
        "train_rows": int(train_rows),
        "val_rows": int(val_rows),
        "metrics": {k: round(float(v), 6) for k, v in metrics.items() if v is not None},
        "params": {
            k: str(v) for k, v in params.items() if isinstance(v, (str, int, float, bool))
        },
    }
    for k, v in (extra or {}).items():
        if k in record:
            record[k] = v
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            record["metrics"][k] = round(float(v), 6)
        else:
            record["params"][k] = str(v)
    df = spark.createDataFrame([record], RUN_LOG_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(log_path)
    return record


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    """All run records in order of saving; a location without records is empty."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path).orderBy("saved_at", "model_name")


@cache
def code_digest() -> str:
    """A digest of the library's own code for splits, features and models."""
    sources = [
        f.read_bytes()
        for part in ("functions", "operators", "plans")
        for f in sorted((files("riskframe") / part).iterdir(), key=lambda f: f.name)
        if f.name.endswith(".py")
    ]
    return hashlib.sha1(b"".join(sources)).hexdigest()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the sizes and modification times of ``paths``
    (files or folders, one level deep) and of the code that derives artefacts
    from them, used to tell whether a derived artefact is still current."""
    parts = [code_digest()]
    for p in paths:
        fs, hpath = _fs_path(spark, p)
        if not fs.exists(hpath):
            parts.append(f"{p}:missing")
            continue
        for s in fs.listStatus(hpath):
            parts.append(f"{s.getPath().getName()}:{s.getLen()}:{s.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]


def current(spark: SparkSession, folder: str, stamp: str) -> bool:
    """True when ``folder`` holds a finished artefact made from inputs with
    fingerprint ``stamp``."""
    marker = f"{folder}/_STAMP_{stamp}"
    return path_exists(spark, marker)


def stamp(spark: SparkSession, folder: str, stamp_value: str) -> None:
    write_text(spark, f"{folder}/_STAMP_{stamp_value}", stamp_value)


# Tables and models are written as versions: each has a folder of its own below
# the artefact's folder, named by its time, and counts once it is stamped.  A
# result that was read earlier therefore stays readable after the next run.


def new_version(folder: str) -> str:
    return f"{folder}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, folder: str, stamp_value: str = "done") -> str | None:
    """The newest version below ``folder`` that carries ``stamp_value``."""
    if not path_exists(spark, folder):
        return None
    for name, is_dir in sorted(list_dir(spark, folder), reverse=True):
        if is_dir and current(spark, f"{folder}/{name}", stamp_value):
            return f"{folder}/{name}"
    return None


def save_table(df: DataFrame, folder: str, stamp_value: str = "done", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``folder``; returns it as stored."""
    spark = df.sparkSession
    path = new_version(folder)
    df.write.partitionBy(*partition_by).parquet(path)
    stamp(spark, path, stamp_value)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
