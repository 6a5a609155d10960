"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes what the one before it kept.  All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import stored
from riskframe.llm.contamination import find_benchmark_text
from riskframe.llm.lines import drop_repeated_lines
from riskframe.llm.queries import TOXIC_FROM, is_held_out, pack_documents
from riskframe.llm.simhash import near_duplicates
from riskframe.llm.toxicity import toxicity_scores
from riskframe.sources.tables import read_raw


def with_row(docs: DataFrame) -> DataFrame:
    """``docs`` and ``row``, which holds all columns: ids may be missing or repeated, so rows travel whole."""
    return docs.withColumn("row", F.struct(*docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not scored as toxic."""
    labels = read_raw(spark, sf_dir, "labels").where(~is_held_out())
    return toxicity_scores(with_row(docs), labels, others=["row"]).where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that at least three share, but for one copy.

    Each row is a document of its own, whatever its id.
    """
    numbered = stored(docs.withColumn("number", F.monotonically_increasing_id()), "numbered-documents")
    kept = drop_repeated_lines(numbered, id_col="number")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Documents without an id come last, and of rows that share an id one stays.
    """
    key = F.struct(
        F.col("doc_id").isNull().alias("missing"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.monotonically_increasing_id().alias("number"),
    )
    # Stored, since row numbers may differ when they are computed again.
    keyed = stored(docs.withColumn("key", key), "keyed-documents")
    groups = near_duplicates(keyed, id_col="key", shingle=4, bits=4)
    first = groups.where(F.col("key") == F.col("component_id")).select("key")
    return keyed.join(first, "key", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = find_benchmark_text(with_row(docs), read_raw(spark, sf_dir, "benchmark"), id_col="row")
    return found.where(F.col("n_hit") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the remaining documents stands in the training sequences.

    ``text_sha256`` tells documents apart that share an id or have none.
    """
    key = F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    packed = pack_documents(spark, docs.select(key.alias("doc_id"), "text"))
    return packed.select("doc_id.*", *[c for c in packed.columns if c != "doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again."""
    docs = read_raw(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
