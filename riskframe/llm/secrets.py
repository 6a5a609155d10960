"""Finds credentials in texts and confirms encoded keys by their structure.

Plain patterns find assignments (``password = ...``), access-key ids and long
hexadecimal runs.  Encoded candidates are reported only after they decode and
parse: a private key must be a DER sequence whose nested lengths add up, or an
OpenSSH container whose length-prefixed strings fill it; a signed token must
have a JSON header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

from pyspark.sql import DataFrame

from riskframe.llm.common import map_columns

# Kinds in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "pem_key", "der_key", "token"]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Keys in hexadecimal may have capitals.
HEX_KEY = re.compile(r"[0-9A-Fa-f]{24,}")
# What string literals put between or in place of a key's characters: escapes such as
# \n and \u003d, and the quotes where one literal ends and the next begins.
LITERAL = r"""\\+(?:[nrt/]|u00[0-9A-Fa-f]{2})|["']\s*(?:[+.\\]\s*)?["']"""
IN_LITERAL = re.compile(LITERAL)
PEM = re.compile(
    r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----"
    rf"([A-Za-z0-9+/=\s]*(?:(?:{LITERAL})[A-Za-z0-9+/=\s]*)*)"
    r"-----END \1PRIVATE KEY-----"
)
# The first byte of a DER sequence makes M the first character, also after an escape like \n.
ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))M[A-Za-z0-9+/]{39,}={0,2}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{2,})\.[A-Za-z0-9_-]*")

# The shortest unbroken run of characters that any pattern but ASSIGN can match.
SHORTEST_RUN = 20


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items that fill ``data``, or None if lengths don't add up."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size = int.from_bytes(data[at : at + n], "big")
            at += n
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is a private key: RSA, elliptic-curve or PKCS #8."""
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_items(outer[0][1])
    if not inner or len(inner) < 2 or inner[0][0] != 0x02 or inner[0][1] not in (b"\0", b"\1"):
        return False
    tags = [tag for tag, _ in inner]
    if tags[:9] == [0x02] * 9:  # version, modulus, exponents, primes, coefficient
        return True
    if tags[1] == 0x04:  # version, private value, then optional curve and point
        return set(tags[2:]) <= {0xA0, 0xA1}
    if tags[1] == 0x30 and len(tags) > 2 and tags[2] == 0x04:  # version, algorithm, key
        algorithm = der_items(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    return False


def is_openssh_key(data: bytes) -> bool:
    """Whether ``data`` is an OpenSSH private-key container."""
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return False
    at, parts = len(magic), 0
    while at + 4 <= len(data):
        if parts == 3:  # the number of keys stands between the names and the keys
            at, parts = at + 4, parts + 1
            continue
        at, parts = at + 4 + int.from_bytes(data[at : at + 4], "big"), parts + 1
    return at == len(data) and parts >= 6


def decode64(text: str) -> bytes:
    text = re.sub(r"[\s=]+", "", text)
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def without_literals(text: str) -> str:
    """``text`` as it reads once string literals are joined, without escaped blanks."""

    def plain(m: re.Match[str]) -> str:
        escape = m[0].lstrip("\\")
        return chr(int(escape[1:], 16)) if escape[0] == "u" else "/" if escape == "/" else ""

    return IN_LITERAL.sub(plain, text)


def is_signed_token(header: str, payload: str) -> bool:
    """Whether both parts decode to JSON objects and the first names an algorithm."""
    try:
        first, second = (
            json.loads(base64.urlsafe_b64decode(x + "=" * (-len(x) % 4))) for x in (header, payload)
        )
    except (ValueError, RecursionError):
        return False
    return isinstance(first, dict) and isinstance(first.get("alg"), str) and isinstance(second, dict)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding, in code points, ordered by start."""
    if not text:
        return []
    found = []
    low = text.lower()
    if any(word in low for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "PRIVATE KEY-----" in text:
        for m in PEM.finditer(text):
            key = decode64(without_literals(m[2]))
            if is_der_key(key) or is_openssh_key(key):
                found.append(("pem_key", *m.span()))
    if max(map(len, text.split()), default=0) >= SHORTEST_RUN:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
        # A key in small letters may touch capitals that don't belong to it.
        for m in (*HEX.finditer(text), *HEX_KEY.finditer(text)):
            if len(m[0]) % 2 == 0 and is_der_key(bytes.fromhex(m[0])):
                found.append(("der_key", *m.span()))
        found += [("der_key", *m.span()) for m in ENCODED.finditer(text) if is_der_key(decode64(m[0]))]
        found += [("token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    return sorted(set(found), key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secret_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``secrets``, an array of (kind, start, end).

    Offsets are code points, ends exclusive.  A null or empty text has an empty
    array; repeated rows and null ids each keep their own row; other columns of
    ``documents`` are ignored.
    """

    def scan(ids: list, texts: list) -> dict[str, list]:
        return {
            id_col: ids,
            "secrets": [[dict(zip(("kind", "start", "end"), x)) for x in find_secrets(t)] for t in texts],
        }

    kind = documents.schema[id_col].dataType.simpleString()
    return map_columns(
        documents.select(id_col, text_col),
        scan,
        f"`{id_col}` {kind}, secrets array<struct<kind: string, start: int, end: int>>",
    )
