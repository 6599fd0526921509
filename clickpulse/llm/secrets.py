"""Secrets in texts: passwords and tokens by assignment, access keys, long hexadecimal strings.

A keyword automaton runs over each text once. Regular expressions are tried
only at the places it reports, anchored there. Hexadecimal strings have no
keyword, so a plain pattern for long runs finds them. Tokens that carry their own checksum
(a prefix, 30 letters or digits, and their CRC-32 in six more) are reported as
a further kind once the checksum holds.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import given_id, id_or_least, per_batch, texts

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Prefixes of published token formats whose last six characters are a checksum of the 30 before.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
CHECKED = re.compile(rb"[a-z]{3}_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
KINDS = ("assign", "access", "hex", "checked")


@cache
def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in (("assign", ASSIGN_WORDS), ("access", ("akia",)), ("checked", CHECKED_PREFIXES)):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum_holds(body: bytes, check: bytes) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in base 62, six digits."""
    number, digits = zlib.crc32(body), ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits = DIGITS[digit] + digits
    return digits.encode() == check


def secret_spans(text: bytes) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` in bytes, ordered; ``kind`` is a place in ``KINDS``."""
    spans, after = [], {"assign": 0, "access": 0, "checked": 0}
    hits = ((end + 1 - size, kind) for end, (kind, size) in automaton().iter(text.lower().decode("latin-1")))
    for start, kind in sorted(hits):
        if start < after[kind]:
            continue
        if match := {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}[kind].match(text, start):
            after[kind] = match.end()
            if kind == "assign" and len(match[1]) >= 6 or kind == "access" and match.end() - start >= 20 or (
                kind == "checked" and checksum_holds(match[1], match[2])
            ):
                spans.append((start, match.end(), KINDS.index(kind)))
    spans += [(match.start(), match.end(), KINDS.index("hex")) for match in HEX.finditer(text)]
    return sorted(spans, key=lambda x: (x[0], x[2]))


def in_characters(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans counted in characters instead of bytes."""
    if text.isascii():
        return spans
    out, byte, count = [], 0, 0
    for start, end, kind in spans:  # spans are ASCII, so their length is the same
        if start < byte:
            byte, count = 0, 0
        count += len(text[byte:start].decode())
        byte = start
        out.append((count, count + end - start, kind))
    return out


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end`` (exclusive, in characters).

    A null or empty text has no spans. Whole texts are read, of any length.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("id", pa.int64()), ("spans", pa.list_(span))])

    def scan(batch: pa.RecordBatch):
        found = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in in_characters(x, secret_spans(x))] for x in texts(batch)]
        yield {"id": batch.column("id").to_pylist(), "spans": found}

    rows = docs.select(id_or_least().alias("id"), F.col("text").cast("binary").alias("text"))
    found = rows.mapInArrow(per_batch(scan, schema), "id long, spans array<struct<kind:string,start:long,end:long>>")
    return found.select(given_id(F.col("id")).alias("doc_id"), "spans")


def _listed(spans):
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _of_kind(kind: str):
    return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each kind, a digest of the spans without checksum, and all spans as text."""
    plain = F.filter("spans", lambda x: x["kind"] != "checked")
    base = [kind for kind in KINDS if kind != "checked"]
    return find_secrets(docs).select("doc_id", *map(_of_kind, base), F.sha2(_listed(plain), 256).alias("base_sha256"),
                                     _listed(F.col("spans")).alias("spans"), _of_kind("checked"))
