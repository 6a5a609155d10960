"""Single corpus operators on small made rows."""

import base64
import hashlib
import json
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm.archives import convert_arc, read_arc, read_warc
from riskframe.llm.contamination import find_benchmark_text
from riskframe.llm.lines import drop_repeated_lines
from riskframe.llm.nearest import nearest
from riskframe.llm.packing import pack, token_pieces
from riskframe.llm.secrets import find_secrets
from riskframe.llm.simhash import near_duplicates
from riskframe.llm.queries import default_tokenizer
from riskframe.llm.toxicity import FuzzyLexicon, context_weight, toxicity_scores
from riskframe.llm.urls import judge_urls


def der(tag, content):
    size = len(content)
    length = bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")
    return bytes([tag]) + length + content


def test_encoded_keys_must_parse():
    # Numbers made up for the test, in the layout of an RSA key.
    numbers = [b"\0"] + [bytes([n]) * 24 for n in range(1, 9)]
    key = base64.b64encode(der(0x30, b"".join(der(2, n) for n in numbers))).decode()
    assert [k for k, _, _ in find_secrets(f"see {key} here")] == ["der_key"]
    assert find_secrets(f"see {key[:-8]} here") == []
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{key[:64]}\n{key[64:]}\n-----END RSA PRIVATE KEY-----"
    assert ("pem_key", 0, len(pem)) in find_secrets(pem)


def test_keys_in_string_literals_and_capital_hex():
    # Numbers made up for the test, in the layout of an RSA key.
    raw = der(0x30, b"".join(der(2, n) for n in [b"\0"] + [bytes([n]) * 24 for n in range(247, 255)]))
    key = base64.b64encode(raw).decode()
    lines = ["-----BEGIN PRIVATE KEY-----", *(key[i : i + 64] for i in range(0, len(key), 64)), "-----END PRIVATE KEY-----"]
    assert "/" in key and key.endswith("=")
    stored = json.dumps({"private_key": "\n".join(lines)})
    joined = '\\n" +\n  "'.join(lines)
    for text in (stored, stored.replace("\\n", "\\r\\n"), json.dumps(stored), stored.replace("=", "\\u003d").replace("/", "\\/"), joined):
        spans = [(text[a:b][:10], text[a:b][-16:]) for kind, a, b in find_secrets(text) if kind == "pem_key"]
        assert spans == [("-----BEGIN", "PRIVATE KEY-----")], text
    assert not [x for x in find_secrets(stored.replace(key[:8], "")) if x[0] == "pem_key"]
    assert find_secrets(f"x\\n{key}") == [("der_key", 3, 3 + len(key))]
    big = raw.hex().upper()
    assert ("der_key", 2, 2 + len(big)) in find_secrets(f"x {big}")
    assert ("der_key", 2, 2 + len(big)) in find_secrets(f"AB{raw.hex()}")


def test_signed_tokens_need_an_algorithm():
    def part(x):
        return base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")

    # A token made up for the test.
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    assert find_secrets(f"x {token}") == [("token", 2, 2 + len(token))]
    assert find_secrets(f"{part({'typ': 'x'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl") == []


def test_spans_point_at_the_original_text(spark):
    docs = spark.createDataFrame([(1, "Ça: ONE, two-Three?  FOUR five!"), (2, None), (None, "one two three four")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "One two three. Four"), (None, "ça")], "item_id long, text string")
    rows = {r.doc_id: r for r in find_benchmark_text(docs, items).collect()}
    assert [docs.first().text[s.start : s.end] for s in rows[1].spans] == ["ONE, two-Three?  FOUR"]
    assert (rows[1].n_words, rows[1].n_hit, rows[1]["items"]) == (6, 4, ["7"])
    assert (rows[2].n_words, rows[2].n_hit, rows[None].n_hit) == (0, 0, 4)


def test_repeated_vectors_take_no_places(spark):
    vectors = [(i, [float(i * i % 101), float(i % 13), 1.0]) for i in range(60)]
    # Queries delivered twice, candidates many times, and ids that have a second vector.
    rows = vectors + vectors[:2] + vectors[2:30] * 12 + [(i, [float(i), 5.0, 2.0]) for i in (0, 7, 40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for parts in (1, 5):
        got = defaultdict(list)
        for r in nearest(table.repartition(parts), F.col("vec_id") < 3).orderBy("query_id", "rank").collect():
            got[r.query_id].append((r.score, r.id))
        assert got.keys() == {0, 1, 2}
        for q in got:
            least = {}
            for i, v in rows:
                if i != q:
                    least[i] = min([math.dist(v, w) for j, w in rows if j == q] + [least.get(i, math.inf)])
            want = sorted((d, i) for i, d in least.items())[:10]
            assert [i for _, i in got[q]] == [i for _, i in want]
            assert [d for d, _ in got[q]] == pytest.approx([d for d, _ in want])


def errors_at_start(term, word, fuzzy):
    """Fewest edits that turn ``term`` into a beginning of ``word``."""
    row = list(range(len(word) + 1))
    for i, a in enumerate(term, 1):
        before, row = row, [i]
        for j, b in enumerate(word, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (a != b)))
    # A beginning of no letters would match any word.
    return min(row[1:], default=9) if fuzzy else 9 * (not word.startswith(term))


def test_fuzzy_lexicon_agrees_with_edit_distance():
    rng = random.Random(8)
    terms = sorted({"".join(rng.choices("abc", k=rng.randint(3, 8))) for _ in range(12)})
    for edits in (1, 2):
        lexicon = FuzzyLexicon(terms, edits)
        for _ in range(3000):
            word = "".join(rng.choices("abcd", k=rng.randint(1, 10)))
            least = min(errors_at_start(t, word, len(t) >= 5) for t in terms)
            assert lexicon.match(word) == (least if least <= edits else None), word


def test_fuzzy_lexicon_allows_one_error():
    lexicon = FuzzyLexicon(["stupid", "oaf"])
    words = ["stupid", "stupidly", "stupd", "stuqid", "xstupid", "stuupid", "oaf", "oof", "study", "st"]
    assert [lexicon.match(w) for w in words] == [0, 0, 1, 1, 1, 1, 0, None, None, None]


def test_quotation_counts_less_than_address():
    quoted, plain, direct = 'He said "what an idiot" then.', "What an idiot then.", "What an idiot you are."
    weights = [context_weight(t, t.index("idiot"), t.index("idiot") + 5) for t in (quoted, plain, direct)]
    assert weights == sorted(weights) and len(set(weights)) == 3


def test_toxicity_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(9, 1), (1, None)], "doc_id long, toxic int")
    assert {r.score for r in toxicity_scores(docs, labels).collect()} == {0.0}


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (None, "some line that is long enough", "b")]])
def test_empty_tables_nulls_and_extra_columns(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    lines = drop_repeated_lines(docs)
    assert sorted((r.text or "") for r in lines.collect()) == sorted((t or "") for _, t, _ in rows)
    assert near_duplicates(docs).count() == len(rows)


def test_archives_keep_every_payload(spark, tmp_path):
    # Pages made up for the test; one holds bytes that are not UTF-8, and one looks like a record.
    long = b"<p>" + b"same text " * 200
    payloads = [long, b"\xff\xfe\r\n\r\nWARC/1.1\r\n", long, b"", b"short", b"short", long]
    names = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
    version = f"2 0 Test\n{names}\n".encode()
    data = b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain 200 - - 0 t.arc %d\n" % len(version) + version + b"\n"
    for i, payload in enumerate(payloads):
        block = b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\nX-Rank: %d\r\n\r\n" % (len(payload), i) + payload
        data += b"http://a b/%d 1.2.3.4 20010203040506 text/html 200 - - 0 t.arc %d\n" % (i, len(block)) + block + b"\n"
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "t.arc").write_bytes(data)
    source, target = str(tmp_path / "arc"), str(tmp_path / "warc")
    assert read_arc(spark, source).count() == len(payloads) + 1
    rank = F.regexp_extract("http_head", r"X-Rank: (\d+)", 1).cast("int")
    convert_arc(spark, source, target, rank)
    records = {r.url: r for r in read_warc(spark, target).collect()}
    assert records.pop(None).record_type == "warcinfo"
    for i, payload in enumerate(payloads):
        r = records[f"http://a b/{i}"]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.date == "2001-02-03T04:05:06Z"
        first = records["http://a b/6"].record_id if i in (0, 2) else None
        assert (r.record_type, r.refers_to) == ("revisit" if first else "response", first)


def test_damaged_archives_are_set_aside(spark, tmp_path):
    # Archives made up for the test: a length that is no number, a cut-off file, and one without a version block.
    version = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    head = b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(version) + version + b"\n"

    def record(name, size=b"4"):
        return b"http://x/%s 1.2.3.4 20010203040506 text/html %s\nbody\n" % (name, size)

    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(head + record(b"1") + record(b"2", b"4x") + record(b"3") + record(b"4", b"99"))
    (tmp_path / "arc" / "b.arc").write_bytes(record(b"5"))
    source, target = str(tmp_path / "arc"), str(tmp_path / "warc")
    problems = [(r.archive, r.problem) for r in read_arc(spark, source).where("problem is not null").orderBy("archive", "position").collect()]
    assert problems == [("a.arc", "no length"), ("a.arc", "shorter than declared"), ("b.arc", "no version block")]
    convert_arc(spark, source, target, F.lit(0))
    assert {r.url for r in read_warc(spark, target).collect()} == {None, "http://x/1", "http://x/3"}


def test_a_million_blanks_are_packed(spark):
    text = " " * 1_200_000 + "x"
    docs = spark.createDataFrame([(1, text), (None, "a b"), (None, None), (1, "a b")], "doc_id long, text string")
    pieces = token_pieces(docs, default_tokenizer())
    packed = pack(pieces).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for t in (text, "a b", "", "a b")]
    assert sum(r.length for r in packed) == sum(ids)
    assert sorted(r.length for r in packed if r.doc is None) == [1, ids[1]]
    assert pack(pieces.limit(0)).count() == 0


def test_one_very_common_url_is_split(spark):
    pages = spark.range(30_000).selectExpr("id", "if(id % 3 > 0, 'http://x.org/a', concat('http://x.org/', id)) AS url", "'own' AS rule")
    rules = spark.createDataFrame([("org", "/", "allow")], "host string, path string, verdict string")
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        judged = judge_urls(pages.repartition(8), rules)
        assert {(r.rule, r.verdict) for r in judged.collect()} == {("org/", "allow")}
        assert "skew=true" in judged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert judge_urls(pages.limit(0), rules.limit(0)).count() == 0
