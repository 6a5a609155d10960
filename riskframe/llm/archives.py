"""Converts legacy ARC web archives to WARC, and reads both.

An ARC file opens with a version block that names the fields of its record lines.
Each record line declares how many bytes follow.  The converter derives what WARC
asks for and ARC lacks: record ids, types, timestamps and digests.  Of equal
payloads one record stays a response and the others become revisits of it.

Archives are read and written by Spark, so they may lie in any store that it
reaches.  A file is read whole by one task: keep archives below 1 GB, as is usual.
"""

from __future__ import annotations

import base64
import hashlib
import re

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import stored
from riskframe.session import ship_package

RECORD = "archive string, position long, url string, ip string, date string, content_type string, http_head string, payload_bytes long, payload_digest string, problem string"
WARC_RECORD = "record_id string, record_type string, url string, date string, refers_to string, http_head string, payload_bytes long, payload_digest string"
# A line that can open a record: it has a date and ends with a length.
RECORD_LINE = re.compile(rb"^\S.* \d{14} .* \d+\r?$", re.M)
# Bytes of records in one Arrow batch.
BATCH_BYTES = 16_000_000


def unpacked(data: bytes) -> bytes:
    """The bytes of a file that may be one or many gzip members."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts) if parts else data


def http_parts(block: bytes) -> tuple[bytes, int]:
    """The HTTP head of a record's block and where its payload starts; no head, no offset."""
    if not block.startswith(b"HTTP/"):
        return b"", 0
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.start()], end.end()) if end else (block, len(block))


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(position, fields, block) of each record of an unpacked ARC file, its version block first.

    Field names come from the version block and are lower case.  URLs may hold
    spaces: the last fields are counted from the right.  What can't be read as a record has
    a field ``problem`` and reaches to the next line that looks like one.
    """
    names: list[str] = []
    at = 0
    while at < len(data):
        end = data.find(b"\n", at)
        if end < 0:
            break
        line = data[at:end].strip()
        if not line:
            at = end + 1
            continue
        text = line.decode("utf-8", "replace")
        declared = text.rpartition(" ")[2]
        size = int(declared) if declared.isascii() and declared.isdecimal() else None
        block = data[end + 1 : end + 1 + (size or 0)]
        if not names and not (size and text.startswith("filedesc:") and block.count(b"\n") > 1):
            yield at, {"problem": "no version block"}, data[at:]
            return
        if size is None or len(block) < size:
            following = RECORD_LINE.search(data, end + 1)
            after = following.start() if following else len(data)
            yield at, {"problem": "no length" if size is None else "shorter than declared"}, data[at:after]
            at = after
            continue
        if not names:
            names = block.split(b"\n")[1].decode().lower().split()
            # The version block's own line has version 1's five fields, or all of them.
            own = text.rsplit(" ", 4 if len(text.split()) == 5 else len(names) - 1)
            yield at, {"url": own[0], "ip-address": own[1], "archive-date": own[2], "content-type": own[3]}, block
        else:
            yield at, dict(zip(names, text.rsplit(" ", len(names) - 1))), block
        at = end + 1 + size


def read_arc(spark: SparkSession, path: str, with_block: bool = True) -> DataFrame:
    """One row per record of the ARC files in ``path``, with its ``block`` unless left out.

    ``payload_digest`` is the lower-case hexadecimal SHA-1 of the block after its HTTP head.
    ``problem`` says why a stretch of a file can't be read as a record; else it is null.
    """
    ship_package(spark)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORD.split(", ")] + ["block"] * with_block
        for batch in batches:
            for row in range(batch.num_rows):
                archive, rows, held = batch.column(0)[row].as_py(), [], 0
                for at, fields, block in arc_records(unpacked(batch.column(1)[row].as_py())):
                    head, start = http_parts(block)
                    payload = memoryview(block)[start:]
                    values = [fields.get(x) for x in ("url", "ip-address", "archive-date", "content-type")]
                    digest = hashlib.sha1(payload).hexdigest()
                    rows.append((archive, at, *values, head.decode("latin-1"), len(payload), digest, fields.get("problem"), block))
                    held += len(block) if with_block else 100
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))

    files = spark.read.format("binaryFile").load(path).select(F.regexp_extract("path", r"[^/]*$", 0), "content")
    return files.mapInArrow(parse, RECORD + ", block binary" * with_block)


def warc_record(row: dict) -> bytes:
    """One WARC record, without the blank lines that close it."""
    block, head = row["block"], row["http_head"].encode("latin-1")
    date = (row["date"] or "").ljust(14, "0")
    stamp = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"
    digest = "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    fields = {"WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": stamp}
    if (row["url"] or "").startswith("filedesc:"):
        kind, content = "warcinfo", "text/plain"
    else:
        kind, content = ("response", "application/http; msgtype=response") if head else ("resource", row["content_type"])
        fields |= {"WARC-Target-URI": row["url"], "WARC-IP-Address": row["ip"], "WARC-Payload-Digest": digest}
    if row["first_id"]:
        kind, block = "revisit", head + b"\r\n\r\n"
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{row['first_id']}>",
        }
    fields |= {
        "WARC-Type": kind,
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Content-Type": content,
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block


def convert_arc(spark: SparkSession, source: str, target: str, rank: Column, least_bytes: int = 1000) -> None:
    """Write the records of the ARC files in ``source`` as gzipped WARC files to the new folder ``target``.

    Of HTTP records with equal payloads of at least ``least_bytes``, the one with the
    greatest ``rank`` (an expression over the columns of ``read_arc``; ties go to the
    later archive and position) stays a response and the others revisit it.  Record ids
    follow from archive name and position, so a repeated run writes the same ones.
    Stretches with a ``problem`` aren't written; :func:`read_arc` lists them.
    """

    def named(records: DataFrame) -> DataFrame:
        key = F.sha1(F.concat_ws("\n", "archive", "position"))
        parts = [F.substring(key, a, n) for a, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
        marked = F.concat(parts[0], F.lit("-"), parts[1], F.lit("-5"), parts[2], F.lit("-8"), parts[3], F.lit("-"), parts[4])
        return records.withColumn("record_id", F.concat(F.lit("urn:uuid:"), marked))

    shared = (F.col("payload_bytes") >= least_bytes) & (F.col("http_head") != "")
    order = F.struct(rank.alias("rank"), "archive", "position")
    firsts = (
        named(read_arc(spark, source, with_block=False))
        .where(shared & F.col("problem").isNull())
        .groupBy(F.col("payload_digest").alias("same"))
        .agg(F.max_by("record_id", order).alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    records = named(read_arc(spark, source)).where("problem IS NULL")
    # Stored, so that Spark can split the records of one very common payload in the join.
    records = records.join(stored(firsts, "first-records"), shared & (F.col("payload_digest") == F.col("same")), "left")
    records = records.withColumn("first_id", F.when(F.col("first_id") != F.col("record_id"), F.col("first_id")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256).to_pylist()
                yield pa.RecordBatch.from_pydict({"record": pa.array([warc_record(r) for r in rows], pa.binary())})

    # The text writer puts the blank lines that close a record after each value.
    lines = records.mapInArrow(write, "record binary").select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(target)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of each record of an unpacked WARC file; field names are lower case."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, data[start:at]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in ``path``.

    ``payload_bytes`` and ``payload_digest`` (lower-case hexadecimal SHA-1) describe the
    full payload; for a revisit, which has none, they come from its headers.
    """
    ship_package(spark)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in WARC_RECORD.split(", ")]
        for batch in batches:
            for row in range(batch.num_rows):
                rows = []
                for fields, block in warc_records(unpacked(batch.column(0)[row].as_py())):
                    head, start = http_parts(block)
                    size, digest = len(block) - start, hashlib.sha1(memoryview(block)[start:]).hexdigest()
                    if fields["warc-type"] == "revisit":
                        declared = re.search(rb"(?i)^content-length:\s*(\d+)", head, re.M)
                        size = int(declared[1]) if declared else None
                        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    refers = fields.get("warc-refers-to", "").strip("<>") or None
                    rows.append(
                        (fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"))
                        + (fields["warc-date"], refers, head.decode("latin-1"), size, digest)
                    )
                columns = list(map(list, zip(*rows))) or [[] for _ in names]
                types = [pa.int64() if x.endswith("long") else pa.string() for x in WARC_RECORD.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, WARC_RECORD)


