"""Corpus jobs against plain single-machine versions, over made rows and stored tables."""

import hashlib
import math
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from tokenizers import Tokenizer

from riskframe.llm import queries

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANKS = " \t\n\r\x0b\x0c"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_documents():
    """Rows made up for these tests; the credentials in them are invented."""
    shared = " ".join(f"word{i}" for i in range(40))
    other = " ".join(f"other{i}" for i in range(60))
    texts = [
        None,
        "",
        " \t\n ",
        "one",
        shared,
        shared.upper(),
        f"before it {shared} after it",
        f"{other} {shared} {other}",
        other,
        other + " x",
        "A line that is repeated often enough.\nown line\r\n\n",
        "  a LINE that is repeated often enough.\t\nsecond own line that is long enough",
        "a line that is repeated often enough.\na line that is repeated often enough.",
        'password = "hunter2hunter2" secret: token: abcdef AKIA' + "Q" * 16 + " " + "0123456789abcdef" * 2,
        "api_key=abc token='é' TOKEN=äbc passwd:xyzxyz\u212aey=1234567",
        "ÉCOLE école été " * 30,
        " ".join(f"long{i % 977}" for i in range(9000)),
        "a" * 5000,
    ]
    rows = [(i * 3 - 6, t) for i, t in enumerate(texts)]
    return pd.DataFrame({"doc_id": [r[0] for r in rows], "text": [r[1] for r in rows]})


@pytest.fixture(scope="module", params=["made", "sf0.01", "odd"])
def root(request, spark, tmp_path_factory):
    if request.param != "made":
        return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    folder = str(tmp_path_factory.mktemp("made"))
    spark.createDataFrame(made_documents(), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    items = [(1, " ".join(f"Word{i}," for i in range(5, 17))), (2, "other3 OTHER4"), (3, None), (4, ""), (10, "été école")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    nan = float("nan")
    vectors = [(i, [float(i % 7), float(i % 11), 1.0]) for i in range(250)]
    vectors += [(300, None), (301, []), (302, [0.0, 0.0, 0.0]), (400, [nan, 1.0, 2.0]), (500, [None, 1.0, 2.0]), (600, [1.0, 2.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    urls = [None, "", "no scheme", "http://Example.ORG/es/x", "http://a.example.org/en/12?x#y", "http://example.org/en/2"]
    urls += ["https://shop.example.com/de/", "https://com/fr/", "http://x.net/fr/", "http://org", "http://org?x=://b/", "a://b.org/c/d#e"]
    urls += ["http://notexample.org/es/", "http://x.com/fr", "http://é.org/É\n/z"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    return folder


def table(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


def documents(root):
    df = table(root, "documents")
    return {int(i): (None if t is None or t is pd.NA or isinstance(t, float) else t) for i, t in zip(df.doc_id, df.text)}


def by_id(df, key="doc_id"):
    rows = df.collect()
    out = {r[key]: r.asDict() for r in rows}
    assert len(out) == len(rows)
    return out


def test_secret_scan(spark, root):
    got = by_id(queries.secret_scan(spark, root))
    docs = documents(root)
    assert got.keys() == docs.keys()
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for i, text in docs.items():
        text = text or ""
        a = [m.span() for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
        k = [m.span() for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        h = [m.span() for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        spans = sorted([(s, n, e) for n, kind in enumerate((a, k, h)) for s, e in kind])
        base = ",".join(f"{('assign', 'access', 'hex')[n]}:{s}:{e}" for s, n, e in spans)
        assert (got[i]["n_assign"], got[i]["n_access"], got[i]["n_hex"]) == (len(a), len(k), len(h))
        assert got[i]["base_sha256"] == sha(base)
        assert set(filter(None, base.split(","))) <= set(got[i]["spans"].split(","))


def test_passage_dedup(spark, root):
    got = by_id(queries.passage_dedup(spark, root))
    docs = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in documents(root).items()}
    first = {}
    for i in sorted(docs):
        for p in range(len(docs[i]) - 12):
            first.setdefault(tuple(docs[i][p : p + 13]), i)
    for i, words in docs.items():
        gone = set()
        for p in range(len(words) - 12):
            if first[tuple(words[p : p + 13])] < i:
                gone.update(range(p, p + 13))
        kept = " ".join(w for p, w in enumerate(words) if p not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_sha256"]) == (len(words), len(gone), sha(kept)), i


def test_line_dedup(spark, root):
    got = by_id(queries.line_dedup(spark, root))
    docs = documents(root)
    holders = defaultdict(set)

    def key(line):
        return line.strip(BLANKS).translate(UPPER)

    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        want = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
        assert (got[i]["n_lines"], got[i]["n_dropped"], got[i]["kept_sha256"]) == want, i


def test_vector_search(spark, root):
    found = defaultdict(list)
    for r in queries.vector_search(spark, root).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    df = table(root, "embeddings")
    usable = {}
    for i, v in zip(df.vec_id, df.embedding):
        if v is not None:
            v = np.array([math.nan if x is None else x for x in v], np.float64)
            if len(v) and np.isfinite(v).all() and v.any():
                usable[int(i)] = v
    asked = [i for i in usable if i % 100 == 0]
    assert found.keys() == {q for q in asked if any(len(v) == len(usable[q]) for i, v in usable.items() if i != q)}
    for q in found:
        near = sorted((math.dist(v, usable[q]), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))[:10]
        got = sorted(found[q])
        assert [r for r, _, _ in got] == list(range(1, len(near) + 1))
        assert [s for _, _, s in got] == pytest.approx([d for d, _ in near], rel=1e-12)
        assert [i for _, i, _ in got] == [i for _, i in near]


def test_simhash_groups(spark, root):
    got = by_id(queries.simhash_groups(spark, root))
    docs, prints = documents(root), {}
    for i, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        shingles = [" ".join(words[p : p + 4]) for p in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0
        assert got[i]["fingerprint"] == f"{prints[i]:016x}"
    ids = sorted(prints)
    marks = np.array([prints[i] for i in ids], np.uint64)
    group = list(range(len(ids)))

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in range(len(ids)):
        for b in np.flatnonzero(np.bitwise_count(marks[a] ^ marks) <= 4).tolist():
            x, y = sorted((top(a), top(b)))
            group[y] = x
    assert {i: got[i]["component_id"] for i in ids} == {i: ids[top(n)] for n, i in enumerate(ids)}


def test_url_verdicts(spark, root):
    got = by_id(queries.url_verdicts(spark, root), "page_id")
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block")]
    rules += [("com", "/fr/", "allow"), ("com", "/de/", "block")]
    df = table(root, "pages")
    for i, url in zip(df.page_id, df.url):
        host = path = ""
        if isinstance(url, str) and "://" in url:
            rest = url.split("://", 1)[1]
            host = re.split(r"[/?#]", rest)[0]
            path = re.split(r"[?#]", rest[len(host) :])[0]
            host = host.translate(UPPER)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert got[i] == {"page_id": i, "host": host, "path": path, "rule": rule, "verdict": verdict}


def test_sequence_packing(spark, root):
    rows = queries.sequence_packing(spark, root).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = documents(root)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in docs.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(part.tobytes())
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, own in ids.items():
        at = 0
        for n, (piece, start, length) in enumerate(sorted(pieces[i])):
            assert (piece, start) == (n, at)
            assert n == 0 or length == 2048
            at += length
        assert at == len(own)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(map(len, ids.values()))
    assert len(sequences) <= 1.02 * total / 2048 + 1


def test_benchmark_hits(spark, root):
    got = by_id(queries.benchmark_hits(spark, root))
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    items = table(root, "benchmark")
    for item, text in zip(items.item_id, items.text):
        words = split.findall((text if isinstance(text, str) else "").translate(UPPER))
        for p in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[p : p + 10])].add(str(int(item)))
    sizes = {len(w) for w in windows}
    for i, text in documents(root).items():
        words, hit, own = split.findall((text or "").translate(UPPER)), set(), set()
        for n in sizes:
            for p in range(len(words) - n + 1):
                if found := windows.get(tuple(words[p : p + n])):
                    hit.update(range(p, p + n))
                    own |= found
        want = {"doc_id": i, "n_words": len(words), "n_hit": len(hit), "n_items": len(own)}
        assert got[i] == want | {"items_sha256": sha(",".join(sorted(own))), "contaminated": bool(hit)}


def test_toxicity_on_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = {r.doc_id: r for r in queries.toxicity(spark, root).collect()}
    labels = table(root, "labels")
    held = [(scores[i].score, y) for i, y in zip(labels.doc_id, labels.toxic) if i in scores and scores[i].held_out]
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in scores.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scores.values())
    hits = sum(s >= 0.3 for s, y in held if y == 1)
    # One toxic label in twenty is on a text without any abusive word.
    assert hits / sum(y == 1 for _, y in held) >= 0.94
    assert hits / max(1, sum(s >= 0.3 for s, _ in held)) > 0.95
