"""Personal data in texts by weak supervision.

Patterns propose spans of eight kinds. Three labellers vote on each span: its form,
a list of known values, and words just before it. Expectation-maximisation over the
counts of all vote patterns estimates how reliable each labeller is, and a logistic
classifier, trained on the resulting probabilities, decides with further features
of the span. Only counts of patterns leave the executors, so the driver's share does
not grow with the texts. Spans of the strict kinds are always reported.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.rows import add_columns, texts_of
from sensorlake.llm.secret_scan import count_of_kind, spans_text
from sensorlake.sources.tables import read_table
from sensorlake.workspace import saved

#: Kinds of spans in the order in which they are listed; the first four are strict.
KINDS = ("email", "ip", "card", "phone", "person", "local_phone", "spelled_email", "national_id")
STRICT = 4

EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"([0-9]++)(?:\.([0-9]+)\.([0-9]+)\.([0-9]+))?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
PERSON = re.compile(r"(?:(?:Mr|Mrs|Ms|Dr|Prof)\.? )?([A-Z][a-z]+) [A-Z][a-z]+\b")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?([2-9][0-9]{2})\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")
SPELLED_EMAIL = re.compile(r"\b[A-Za-z0-9._-]{1,64} ?[\[(]?at[\])]? ?[A-Za-z0-9-]{1,63} ?[\[(]?dot[\])]? ?([a-z]{2,6})\b")
NATIONAL_ID = re.compile(r"(?<![0-9-])([0-9]{3})-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Common given names, common top-level domains and calling codes that the list labeller knows.
GIVEN_NAMES = frozenset(
    "James Mary Robert Patricia John Jennifer Michael Linda David Elizabeth William Barbara Richard Susan Joseph "
    "Jessica Thomas Sarah Charles Karen Daniel Lisa Matthew Nancy Anthony Betty Mark Sandra Paul Ashley Steven Emily "
    "Andrew Anna Peter Maria Hans Klaus Ursula Pierre Marie Jean Claude Jose Carlos Carmen Juan Lucia".split()
)
DOMAINS = frozenset("com org net edu gov info io de fr es uk eu us ca".split())
CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "41", "43", "44", "45", "46", "47", "48", "49")
#: Words before a span of each kind that speak for it.
CUES = (
    ("mail", "contact", "write"), ("ip", "host", "server", "address"), ("card", "visa", "credit", "pay"),
    ("phone", "tel", "call", "mobile", "fax"), ("name", "dear", "mr", "mrs", "dr", "signed"),
    ("phone", "tel", "call", "mobile", "fax"), ("mail", "contact", "write"), ("ssn", "social", "passport", "id"),
)
BEFORE = 40

SPAN = "struct<kind: int, start: int, end: int, form: int, known: int, cue: int, size: int, digits: int>"
LABELLERS = ("form", "known", "cue")
FEATURES = {"kind": len(KINDS), "form": 2, "known": 2, "cue": 2, "size": 4, "digits": 4}


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int, int, int]]:
    """``(kind, start, end, form, known)`` of the strict kinds.

    Leftmost matches that do not overlap within a kind; a match that fails its test
    is dropped and its characters are not tried again.
    """
    found = []
    if "@" in text:
        for m in EMAIL.finditer(text):
            if m[1]:
                domain = m[1].rpartition(".")[2].lower()
                found.append((0, m.start(), m.end(), int(domain.isalpha() and len(domain) > 1), int(domain in DOMAINS)))
    if "." in text:
        for m in IP.finditer(text):
            parts = [x.lstrip("0") for x in m.groups() if x is not None]
            if len(parts) == 4 and all(len(x) < 4 and int(x or 0) <= 255 for x in parts):
                found.append((1, m.start(), m.end(), int(parts[0] != ""), int(parts[0] not in ("10", "127"))))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = re.sub("[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, m.start(), m.end(), int(len(digits) == 16), int(digits[0] in "3456")))
    if "+" in text:
        for m in PHONE.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 8 <= len(digits) <= 15:
                found.append((3, m.start(), m.end(), int(len(digits) >= 10), int(digits.startswith(CALLING_CODES))))
    return found


def loose_spans(text: str) -> list[tuple[int, int, int, int, int]]:
    """The same for the kinds that need the classifier's word."""
    found = []
    for m in PERSON.finditer(text):
        found.append((4, m.start(), m.end(), int(m.start(1) > m.start()), int(m[1] in GIVEN_NAMES)))
    for kind, pattern in ((5, LOCAL_PHONE), (7, NATIONAL_ID)):
        for m in pattern.finditer(text):
            found.append((kind, m.start(), m.end(), int("-" in m[0]), int(m[1] not in ("000", "555", "666"))))
    if " dot " in text or "dot]" in text or "dot)" in text:
        for m in SPELLED_EMAIL.finditer(text):
            found.append((6, m.start(), m.end(), int("[" in m[0] or "(" in m[0]), int(m[1] in DOMAINS)))
    return found


def candidate_spans(text: str) -> list[dict]:
    """All proposed spans of a text with their votes and features, by kind, then start.

    A loose span that touches a strict one is part of it and is left out.
    """
    out, strict, loose = [], strict_spans(text), loose_spans(text)
    if strict and loose:
        taken = np.zeros(len(text) + 1, np.int64)
        np.add.at(taken, [s[1] for s in strict], 1)
        np.add.at(taken, [s[2] for s in strict], -1)
        taken = np.cumsum(np.cumsum(taken) > 0)
        loose = [s for s in loose if taken[s[2] - 1] == (taken[s[1] - 1] if s[1] else 0)]
    for kind, start, end, form, known in sorted(strict + loose):
        words = re.findall("[a-z]+", text[max(0, start - BEFORE) : start].lower())
        span = text[start:end]
        share = sum(c.isdigit() for c in span) / len(span)
        out.append({
            "kind": kind, "start": start, "end": end, "form": form, "known": known,
            "cue": int(any(w.startswith(CUES[kind]) for w in words)),
            "size": min(3, len(span) // 10), "digits": min(3, int(share * 4)),
        })
    return out


def reliabilities(votes: np.ndarray, kinds: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that spans of each vote pattern are personal data, by expectation-maximisation.

    Labellers err independently, at rates shared by all kinds; each kind has its own
    share of true spans. The strict kinds start, and count, as mostly true.
    """
    p = np.where(kinds < STRICT, 0.9, 0.2 + 0.6 * votes.mean(axis=1))
    for _ in range(rounds):
        weights = np.stack([counts * (1 - p), counts * p])
        rates = (weights @ votes + 1) / (weights.sum(axis=1, keepdims=True) + 2)
        share = (np.bincount(kinds, counts * p, len(KINDS)) + 1) / (np.bincount(kinds, counts, len(KINDS)) + 2)
        share[:STRICT] = np.maximum(share[:STRICT], 0.9)
        log = votes @ np.log(rates).T + (1 - votes) @ np.log(1 - rates).T
        odds = log[:, 1] - log[:, 0] + np.log(share[kinds] / (1 - share[kinds]))
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def train_classifier(patterns: list[tuple[tuple[int, ...], int]], penalty: float = 1.0) -> dict[str, list[float]]:
    """Weights for each value of each feature, from the counts of feature patterns."""
    if not patterns:
        return {name: [0.0] * size for name, size in FEATURES.items()}
    values, counts = np.array([x for x, _ in patterns]), np.array([n for _, n in patterns], np.float64)
    votes = values[:, [list(FEATURES).index(x) for x in LABELLERS]].astype(np.float64)
    truth = reliabilities(votes, values[:, 0], counts)
    firsts = np.cumsum([0, *FEATURES.values()])
    x = np.zeros((len(values), firsts[-1]))
    for k, first in enumerate(firsts[:-1]):
        x[np.arange(len(values)), first + values[:, k]] = 1
    beta, counts = np.zeros(x.shape[1]), counts * min(1.0, 1e4 / counts.sum())
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (counts * (truth - p)) - penalty * beta
        beta += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(beta)), slope)
    return {name: beta[a:b].tolist() for name, a, b in zip(FEATURES, firsts, firsts[1:], strict=False)}


def span_score(span: Column, weights: dict[str, list[float]]) -> Column:
    """The classifier's log odds for a span."""
    total = F.lit(0.0)
    for name, values in weights.items():
        total = total + F.get(F.array(*map(F.lit, values)), span[name])
    return total


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of each row of ``documents``: kind, start and end of personal data.

    Spans count characters, end exclusive, sorted by kind, then start. Null and
    empty texts have none, repeated rows are scanned each, and an empty table gives
    an empty result. The classifier learns from all given texts.
    """
    proposed = saved(
        add_columns(
            documents.select("doc_id", "text"), {"spans": f"array<{SPAN}>"},
            lambda batch: [[candidate_spans(x) for x in texts_of(batch)]],
        ).drop("text"),
        "personal-data",
    )
    names = list(FEATURES)
    counts = proposed.select(F.inline("spans")).groupBy(*names).count().orderBy(*names).collect()  # one row for each pattern
    weights = train_classifier([(tuple(r[x] for x in names), r["count"]) for r in counts])
    kept = F.filter("spans", lambda s: (s["kind"] < STRICT) | (span_score(s, weights) > 0))
    return proposed.select("doc_id", kept.alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the strict kinds, a digest of their spans, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    counts = [count_of_kind(F.col("spans"), k).alias(f"n_{name}") for k, name in enumerate(KINDS[:STRICT])]
    strict = F.filter("spans", lambda s: s["kind"] < STRICT)
    return found.select(
        "doc_id",
        *counts,
        F.sha2(spans_text(strict, KINDS), 256).alias("base_sha256"),
        spans_text(F.col("spans"), KINDS).alias("spans"),
    )
