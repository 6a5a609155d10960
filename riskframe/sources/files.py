"""File sources: applicant CSV exports, format by extension, folder catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.sources.artifacts import require_path
from riskframe.sources.tables import BORROWER_COLUMNS, BORROWER_SCHEMA, nan_as_null

LABEL = "serious_dlq_2yrs"


def read_csv(spark: SparkSession, path: str, schema: str | StructType, **options: str | int | bool) -> DataFrame:
    """CSV file(s) in ``path`` with the given column types and any options of Spark's CSV reader.

    Unless an option says otherwise there is a header line, fields are separated by commas,
    text may stand in double quotes (doubled inside), may hold line breaks there, and an
    empty field is missing; with another ``nullValue``, a quoted one is an empty text.  Files with quoted line breaks can't be split, so
    pass ``multiLine=False`` for large files that have none.  A missing path raises
    ``FileNotFoundError``.
    """
    require_path(spark, path)
    usual = {"header": True, "sep": ",", "quote": '"', "escape": '"', "multiLine": True}
    return spark.read.options(**usual | options).schema(schema).csv(path)


def read_applicant_csv(spark: SparkSession, path: str, **options: str | int | bool) -> DataFrame:
    """Applicant CSV export(s) with a header line whose first, unnamed column
    is the row id, read with the declared applicant schema.

    Empty fields and ``NA`` are missing; ``nan`` is read as NaN and then as
    NULL.  ``options`` are those of :func:`read_csv`.
    """
    text_schema = ", ".join(f"`{c}` string" for c in BORROWER_COLUMNS)
    raw = read_csv(spark, path, text_schema, **{"multiLine": False} | options)
    return nan_as_null(raw.select(*[_typed(c, f.dataType) for c, f in zip(BORROWER_COLUMNS, BORROWER_SCHEMA.fields)]))


MISSING_TEXT = ["", "NA"]


def _typed(c: str, dtype):
    """Text field → declared type; empty or NA is missing, nan is NaN."""
    t = F.trim(F.col(f"`{c}`"))
    return F.when(t.isNull() | t.isin(*MISSING_TEXT), F.lit(None)).otherwise(t).cast(dtype).alias(c)


def read_by_extension(spark: SparkSession, path: str) -> DataFrame:
    """A scoring input: Parquet when the path ends in ``.parquet`` (case as
    written), otherwise CSV with a header.  Columns are the applicant id, the
    ten fields and ``label`` (the default flag when present, else NULL)."""
    require_path(spark, path)
    types = {f.name: f.dataType for f in BORROWER_SCHEMA.fields}
    if path.endswith(".parquet"):
        df = spark.read.parquet(path)
        conv = {c: F.col(c).cast(types[c]) for c in df.columns if c in types}
    else:
        df = spark.read.option("header", True).csv(path)
        conv = {c: _typed(c, types[c]) for c in df.columns if c in types}
    cols = []
    for c in BORROWER_COLUMNS:
        if c == LABEL:
            continue
        cols.append(conv[c].alias(c) if c in conv else F.lit(None).cast(types[c]).alias(c))
    label = conv[LABEL].cast("bigint") if LABEL in conv else F.lit(None).cast("bigint")
    return nan_as_null(df.select(*cols, label.alias("label")))


def file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Per sub-folder of ``root`` that holds files: the sorted names of the
    files directly inside it.  Files in ``root`` itself and in deeper
    folders are not listed; hidden files (``_`` or ``.`` prefixes, such as
    commit markers) are not data files and are skipped by the listing.

    The listing is a ``binaryFile`` scan that reads only the ``path`` column,
    so file contents are never loaded.
    """
    require_path(spark, root)
    base = root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
        .select("path")
    )
    prefix_len = F.length(F.lit(_qualified(spark, base))) + 2
    rel = F.substring(F.col("path"), prefix_len, 1 << 30)
    parts = F.split(rel, "/")
    listed = files.select(parts.alias("_p")).where(F.size("_p") == 2)
    listed = listed.select(F.col("_p")[0].alias("folder"), F.col("_p")[1].alias("name"))
    out = listed.groupBy("folder").agg(F.sort_array(F.collect_list("name")).alias("files"))
    return out.select("folder", "files", F.size("files").cast("int").alias("n_files"))


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p)).rstrip("/")
