"""Corpus jobs ``(spark, root) -> DataFrame`` over a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.ranking import join_group_facts
from riskframe.llm.chat import format_conversations, joined, learned_text, read_turns
from riskframe.llm.contamination import find_benchmark_text
from riskframe.llm.dialogues import conversation_digests, repair_conversations
from riskframe.llm.lines import drop_repeated_lines
from riskframe.llm.nearest import nearest
from riskframe.llm.packing import pack, token_pieces
from riskframe.llm.repeats import drop_repeated_passages
from riskframe.llm.secrets import secret_spans
from riskframe.llm.simhash import near_duplicates
from riskframe.llm.toxicity import toxicity_scores
from riskframe.llm.urls import judge_urls
from riskframe.llm.vector_codes import compress_vectors
from riskframe.sources.tables import read_raw

TOXIC_FROM = 0.3

URL_RULES = """
SELECT * FROM VALUES
  ('org', '/', 'allow'),
  ('example.org', '/es/', 'block'),
  ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'),
  ('com', '/de/', 'block')
AS rules(host, path, verdict)
"""


def sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by kind and where they stand."""
    found = secret_spans(read_raw(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("secrets", lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        sha256(joined(base)).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier one has."""
    kept = drop_repeated_passages(read_raw(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their id, that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from labels outside the held-out quarter."""
    labels = read_raw(spark, root, "labels").where(~is_held_out())
    scores = toxicity_scores(read_raw(spark, root, "documents"), labels)
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that at least three share, but for one copy."""
    kept = drop_repeated_lines(read_raw(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    found = nearest(read_raw(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    groups = near_duplicates(read_raw(spark, root, "documents"), shingle=4, bits=4)
    mark = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", mark.alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host and path, the rule that fits its URL, and the verdict."""
    judged = judge_urls(read_raw(spark, root, "pages").select("page_id", "url"), spark.sql(URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def default_tokenizer() -> str:
    """The text of the byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def pack_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """All documents' tokens in sequences of at most 2048."""
    packed = pack(token_pieces(documents, default_tokenizer()))
    return packed.select(
        F.col("doc").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences."""
    return pack_documents(spark, read_raw(spark, root, "documents"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words that lie in ten-word passages of test items."""
    found = find_benchmark_text(read_raw(spark, root, "documents"), read_raw(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repair_report(rows: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of each conversation in ``rows``."""
    repairs, repaired = repair_conversations(rows)
    digests = conversation_digests(repaired).withColumnRenamed("conversation", "repaired")
    both = repairs.join(digests, F.col("conversation").eqNullSafe(F.col("repaired")))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return both.select(F.col("conversation").alias("conv_id"), *counts, "audit", F.col("digest").alias("repaired_sha256"))


def formatting_report(rows: DataFrame) -> DataFrame:
    """What each formatted conversation in ``rows`` says when it is read back: turns, and text under the loss mask."""
    formatted = format_conversations(rows).withColumn("formatted", joined(F.col("segments")))
    read = formatted.select(
        F.col("conversation").alias("conv_id"),
        read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("segments")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha256(F.array_join(turns, "")).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        sha256(F.col("learned")).alias("loss_sha256"),
        "formatted_chars",
    )


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's four-byte code and its error, alone and summed over its label."""
    codes, codebooks = compress_vectors(read_raw(spark, root, "embeddings"))
    known = F.struct("label").alias("group")  # a struct, since missing labels belong together
    totals = codes.groupBy(known).agg(F.sum("error").alias("label_error"))
    entries = ",".join(str(int(x)) for book in codebooks for x in book.ravel())
    return join_group_facts(codes.withColumn("group", known), totals, ["group"], "vec_id").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"),
    )
