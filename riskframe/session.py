"""Session helpers: a local session for tests and a shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("riskframe")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "12g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``).  Jobs write models, splits and stream
    state below it so that any executor and any later job can read them.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir() or path
    if not path and sc.master.startswith("local"):
        # A single-machine session (tests, notebooks) gets a folder of its user
        # in the temp directory, shared by later local sessions so that saved
        # models are reused; a cluster must name a shared folder.
        local = os.path.join(tempfile.gettempdir(), f"riskframe-{os.getuid()}")
        os.makedirs(local, exist_ok=True)
        sc.setCheckpointDir(local)
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return path.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for artefacts of one job family, beside the checkpoint root.

    ``setCheckpointDir`` adds a per-application subfolder; artefacts go next
    to it so that later applications find saved models and tables.
    """
    root = checkpoint_root(spark)
    base = root.rsplit("/", 1)[0] if _is_app_subfolder(root) else root
    return "/".join([base, "riskframe", *parts])


def _is_app_subfolder(path: str) -> bool:
    import re

    return bool(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", path.rsplit("/", 1)[-1]))


def dataset_tag(root: str) -> str:
    """A short stable tag for a data folder, used to keep artefacts apart."""
    norm = os.path.abspath(root) if "://" not in root else root
    return hashlib.sha1(norm.encode()).hexdigest()[:12]


def materialize(df):
    """Cut the lineage of an intermediate result that later steps read more
    than once, with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Python UDFs defined in the package are pickled by reference, so workers
    must import it.  Where the package is not installed on the executors,
    a zip of it is added with ``addPyFile`` once per application.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="riskframe-pkg-"), "riskframe.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(out)
    _SHIPPED.add(app)


# Largest table joined with an explicit broadcast hint; bigger ones are left to
# the optimizer (AQE broadcasts at run time only under its own size limit).
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df, max_rows: int = BROADCAST_ROW_LIMIT):
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    Used for lookup tables whose size is bounded by construction (one row per
    age band or label); the count makes the bound a checked fact rather than
    an assumption when a caller passes its own table.
    """
    from pyspark.sql import functions as F

    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def shuffled(df):
    """``df`` marked to be joined by a shuffle.

    Spark underestimates tables of arrays, of Python results and from well-compressed files, and
    would send them whole through its driver to every task, although they grow with the input.
    """
    return df.hint("merge")


# Settings for large clusters (the data sizes the jobs are designed for).
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "20000",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
