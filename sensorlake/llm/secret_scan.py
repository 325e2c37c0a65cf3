"""Secrets in texts: patterns first, then confirmation by the structure of what they encode.

Long runs of base64 or hex are decoded and parsed; base64 that is wrapped over lines,
with real line ends or escaped ones as in JSON strings, counts as one run. A span is reported as a key when
the bytes are a DER sequence whose nested lengths add up, or an OpenSSH key whose
length-prefixed fields do, and as a token when its first part is the JSON header of
a signed token. Random identifiers and digests fail these tests.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.rows import add_columns
from sensorlake.sources.tables import read_table

#: Kinds of spans in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "signed")
PATTERN_KINDS = KINDS[:3]

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
SIGNED = re.compile(r"(?:(?<![A-Za-z0-9_-])|(?<=\\[nrt]))eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
ENCODED = re.compile("[A-Za-z0-9+/_-]{40,}={0,2}")
ARMOUR = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----([A-Za-z0-9+/=\s\\]++)-----END \1-----")
#: The first line of base64 that can be a DER sequence or an OpenSSH key, at the start of a word or line.
KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nr]))(?:M[A-I]|b3BlbnNz)[A-Za-z0-9+/_-]{6,}")
LINE = re.compile(r"[A-Za-z0-9+/_-]+")
LINE_END = re.compile(r"[ \t]*(?:\\+[nr]|[\n\r])(?:\\+[nrt]|\s)*")
PADDING = re.compile("={0,2}")
PLAIN = str.maketrans("-_", "+/")
MAGIC = b"openssh-key-v1\0"
SHORTEST = 20  # characters without white space that access keys, hex and unbroken encoded keys need

SPANS = "array<struct<kind: int, start: int, end: int>>"


def decoded(text: str) -> bytes:
    """The bytes that a run of hex, base64 or its URL-safe form stands for; none if it is neither."""
    try:
        if re.fullmatch("(?:[0-9a-fA-F]{2})+", text):
            return bytes.fromhex(text)
        plain = re.sub(r"\\+[nrt]|\\+|\s+", "", text).rstrip("=").translate(str.maketrans("-_", "+/"))
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def der_length(data: bytes, at: int) -> tuple[int, int]:
    """The content's first byte and its end, for the DER element at ``at``; (0, -1) if malformed."""
    if at + 2 > len(data):
        return 0, -1
    size, start = data[at + 1], at + 2
    if size >= 128:
        more = size - 128
        if not 1 <= more <= 4 or start + more > len(data):
            return 0, -1
        size, start = int.from_bytes(data[start : start + more], "big"), start + more
    return start, start + size


def is_key(data: bytes) -> bool:
    """Whether bytes are a whole DER sequence of two elements or more, or an OpenSSH key."""
    if data.startswith(MAGIC):
        at = len(MAGIC)
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 <= len(data)
    if len(data) < 24 or data[0] != 0x30:
        return False
    at, end = der_length(data, 0)
    if end != len(data):
        return False
    elements = 0
    while 0 < at < end:
        if data[at] not in (0x02, 0x03, 0x04, 0x05, 0x06, 0x30, 0x31, 0xA0, 0xA1):
            return False
        elements, at = elements + 1, der_length(data, at)[1]
    return at == end and elements >= 2


def key_size(data: bytes) -> int:
    """The length that the key at the start of ``data`` states for itself; 0 if it states none."""
    if not data.startswith(MAGIC):
        return max(der_length(data, 0)[1], 0) if data[:1] == b"\x30" else 0
    at = len(MAGIC)
    for _ in range(3):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    keys, at = int.from_bytes(data[at : at + 4], "big"), at + 4
    for _ in range(keys + 1):  # public keys, then the private ones together
        if at + 4 > len(data):
            return 0
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at


class EncodedBytes:
    """The bytes that a run of base64 stands for, decoded only where they are read."""

    def __init__(self, text: str, start: int, size: int | None = None):
        self.text, self.start = text, start
        self.size = (len(text) - start) * 3 // 4 if size is None else size

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, at: int | slice) -> int | bytes:
        first, end, _ = (slice(at, at + 1) if isinstance(at, int) else at).indices(self.size)
        begin = first // 3
        part = self.text[self.start + begin * 4 : self.start - (-end // 3) * 4].translate(PLAIN)
        found = binascii.a2b_base64(part[: len(part) - (len(part) % 4 == 1)] + "=" * (-len(part) % 4))[first - begin * 3 : end - begin * 3]
        return found[0] if isinstance(at, int) else found

    def startswith(self, start: bytes) -> bool:
        return self[: len(start)] == start


class WrappedLines:
    """Base64 that goes on from line to line, joined once for all places in it that look like the start of a key."""

    def __init__(self, text: str):
        self.text, self.until = text, -1

    def key_end(self, start: int) -> int:
        """The end of the key that starts at ``start``, the first letter of a line; -1 if there is none.

        Its own length says how far it goes; its last character ends a line or word.
        """
        if start >= self.until:
            self.places, self.sizes, parts, at = [], [0], [], start
            while line := LINE.match(self.text, at):
                self.places.append(at)
                self.sizes.append(self.sizes[-1] + len(line[0]))
                parts.append(line[0])
                self.until = line.end()
                gap = LINE_END.match(self.text, line.end())
                at = gap.end() if gap else len(self.text)
            self.joined = "".join(parts)
        first = self.sizes[bisect_left(self.places, start)]
        data = EncodedBytes(self.joined, first)
        size = key_size(data)
        if not 0 < size <= len(data) or not is_key(EncodedBytes(self.joined, first, size)):
            return -1
        last = first - (-size * 4 // 3)
        line = bisect_left(self.sizes, last) - 1
        end = self.places[line] + last - self.sizes[line]
        return -1 if LINE.match(self.text, end) else PADDING.match(self.text, end).end()


def covered(spans: list[tuple[int, int, int]], place: int) -> bool:
    """Whether one of the spans, sorted and apart from each other, covers ``place``."""
    before = bisect_right(spans, place, key=lambda s: s[0])
    return before > 0 and place < spans[before - 1][2]


def is_signed_header(part: str) -> bool:
    try:
        header = json.loads(decoded(part))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all secrets, sorted; kinds are positions in KINDS.

    Pattern kinds: leftmost matches that do not overlap within a kind; a match
    that is too short is dropped and its characters are not tried again.
    """
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "eyJ" in text:
        found += [(m.start(), 4, m.end()) for m in SIGNED.finditer(text) if is_signed_header(m[0].split(".")[0])]
    framed = [(m.start(), 3, m.end()) for m in ARMOUR.finditer(text) if is_key(decoded(m[2]))]
    wrapped, lines = [], WrappedLines(text)
    for m in KEY_START.finditer(text):
        if not covered(framed, m.start()) and not covered(wrapped, m.start()) and (end := lines.key_end(m.start())) > 0:
            wrapped.append((m.start(), 3, end))
    found += framed + wrapped
    if max(map(len, text.split()), default=0) < SHORTEST:
        return sorted(found)
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in ENCODED.finditer(text):
        if not covered(framed, m.start()) and not covered(wrapped, m.start()) and is_key(decoded(m[0])):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def redacted(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """The text with every stretch that spans cover replaced by ``mark``."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with ``secrets`` (their spans) and ``redacted_text``, where ``mark`` stands for them.

    Spans count characters, end exclusive, and are sorted by start. All columns are
    kept; columns of those two names are replaced. A null text has no spans and
    stays null; repeated rows are scanned each.
    """

    def scan(batch: pa.RecordBatch) -> list[list]:
        texts = batch.column("text").to_pylist()
        spans = [secret_spans(x or "") for x in texts]
        clean = [redacted(x, s, mark) if s else x for x, s in zip(texts, spans, strict=True)]
        return [[[{"kind": k, "start": a, "end": b} for a, k, b in s] for s in spans], clean]

    return add_columns(documents, {"secrets": SPANS, "redacted_text": "string"}, scan)


def spans_text(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of spans, joined by commas in their order."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
        ),
        ",",
    )


def count_of_kind(spans: Column, kind: int) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the pattern kinds, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] < len(PATTERN_KINDS))
    counts = [count_of_kind(F.col("secrets"), k).alias(f"n_{name}") for k, name in enumerate(PATTERN_KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(spans_text(base, KINDS), 256).alias("base_sha256"),
        spans_text(F.col("secrets"), KINDS).alias("spans"),
    )
