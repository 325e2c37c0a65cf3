"""Removal of passages that an earlier document already has.

A window of words is a repeat if a document with a smaller doc_id has the same one.
To find windows worth comparing, short anchors are hashed only at positions of a
difference cover: for any two places there is a small shift that puts both on the
cover, so equal windows always share an anchor. Anchors found twice are extended to
the windows around them, and those are compared by the smallest doc_id that has them.

Texts are dealt into groups of bounded size. Groups exchange sorted sets of hashes,
each value once per group, so a passage that every document has costs no more than
one entry per group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.rows import byte_planes, bytes_of, from_byte_planes, hashed_words, window_hashes
from sensorlake.sources.tables import read_table

GROUP_BYTES = 8_000_000
NO_ID = np.iinfo(np.int64).max  # a null doc_id comes after all others


def difference_cover(period: int) -> list[int]:
    """A few residues whose differences are all residues modulo ``period``."""
    cover: list[int] = [0]
    while len(seen := {(a - b) % period for a in cover for b in cover}) < period:
        gain = lambda x: len(seen | {(x - a) % period for a in cover} | {(a - x) % period for a in cover})
        cover.append(max((x for x in range(period) if x not in cover), key=gain))
    return sorted(cover)


class Windows:
    """The word windows of a group of texts, with hashes for windows and anchors."""

    def __init__(self, texts: list[bytes], size: int):
        self.size, self.period = size, (size + 1) // 2
        self.anchor = size + 1 - self.period
        self.words, _, self.ends = hashed_words(texts)

    def starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``size`` words of one text start, and their texts."""
        text = np.repeat(np.arange(len(self.ends) - 1), np.diff(self.ends))
        at = np.arange(len(text))
        inside = at + size <= self.ends[text + 1]
        return at[inside], text[inside]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Places on the cover and the hashes of the anchors there."""
        at, text = self.starts(self.anchor)
        covered = np.isin((at - self.ends[text]) % self.period, difference_cover(self.period))
        at = at[covered]
        return at, window_hashes(self.words, self.anchor)[at] if len(at) else np.zeros(0, np.uint64)

    def all(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where windows start, their texts and their hashes."""
        at, text = self.starts(self.size)
        return at, text, window_hashes(self.words, self.size)[at] if len(at) else np.zeros(0, np.uint64)


def dealt(group: int, values: np.ndarray, groups: int, more: np.ndarray | None = None) -> pa.Table:
    """Sorted distinct hashes cut into ``groups`` ranges, a row for each range that has some."""
    part = (values >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(part, prepend=~part[:1]))
    parts = list(zip(part[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(values)], strict=False))
    columns = {
        "part": pa.array([k for k, _, _ in parts], pa.int32()),
        "text_group": pa.array([group] * len(parts), pa.int32()),
        "hashes": pa.array([byte_planes(values[a:b]) for _, a, b in parts], pa.binary()),
    }
    if more is not None:
        columns["ids"] = pa.array([more[a:b].tobytes() for _, a, b in parts], pa.binary())
    return pa.table(columns)


def group_of(table: pa.Table) -> int:
    return table["text_group"][0].as_py()


def ids_of(table: pa.Table) -> np.ndarray:
    return table["doc_id"].combine_chunks().fill_null(NO_ID).to_numpy()


def returned(table: pa.Table, keep: list[np.ndarray]) -> pa.Table:
    """For each row of a range, those of its hashes that ``keep`` marks."""
    rows = [(g, byte_planes(v)) for g, v in zip(table["text_group"].to_pylist(), keep, strict=True) if len(v)]
    return pa.table([pa.array([g for g, _ in rows], pa.int32()), pa.array([v for _, v in rows], pa.binary())], ["text_group", "hashes"])


def hash_set(table: pa.Table, dtype: type) -> np.ndarray:
    return np.sort(np.concatenate([*(from_byte_planes(x, dtype) for x in table["hashes"].to_pylist()), np.zeros(0, dtype)]))


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def remove_repeats(documents: DataFrame, size: int = 13) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)`` for each row of ``documents``.

    Words lie between ASCII white space. Every word covered by a window of ``size``
    words that also starts in a document with a smaller doc_id is removed; windows are
    judged on the given texts. kept_text joins the other words by one space. Null
    texts have no words; a null doc_id comes after all others; rows with the same
    doc_id do not remove each other's words; an empty table gives an empty result.
    """
    total = documents.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    groups = max(1, -(-total // GROUP_BYTES))
    number = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(groups)).cast("int")
    texts = documents.select("doc_id", "text", number.alias("text_group"))

    def anchors(table: pa.Table) -> pa.Table:
        _, hashes = Windows(bytes_of(table), size).anchors()
        values, counts = np.unique(hashes, return_counts=True)
        # One that the group has twice is sent as it is; the mark tells that it is repeated.
        return dealt(group_of(table), values, groups, (counts > 1).astype(np.uint8))

    def repeated(table: pa.Table) -> pa.Table:
        sets = [from_byte_planes(x, np.uint64) for x in table["hashes"].to_pylist()]
        twice = [np.frombuffer(x, np.uint8) > 0 for x in table["ids"].to_pylist()]
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        common = values[counts > 1]
        return returned(table, [x[among(x, common) | t] for x, t in zip(sets, twice, strict=True)])

    def candidates(table: pa.Table, anchors: pa.Table) -> pa.Table:
        windows = Windows(bytes_of(table), size)
        places, hashes = windows.anchors()
        hit = np.zeros(len(windows.words) + windows.period, np.int64)
        hit[places[among(hashes, hash_set(anchors, np.uint64))]] = 1
        sums = np.concatenate([[0], np.cumsum(hit)])
        at, text, values = windows.all()
        near = sums[at + windows.period] > sums[at]  # an anchor inside the window is repeated
        order = np.lexsort((ids_of(table)[text[near]], values[near]))
        values, ids = values[near][order], ids_of(table)[text[near]][order]
        first = np.flatnonzero(np.diff(values, prepend=~values[:1]) != 0)
        return dealt(group_of(table), values[first], groups, ids[first])

    def earlier(table: pa.Table) -> pa.Table:
        sets = [from_byte_planes(x, np.uint64) for x in table["hashes"].to_pylist()]
        ids = [np.frombuffer(x, np.int64) for x in table["ids"].to_pylist()]
        values, place = np.unique(np.concatenate(sets), return_inverse=True)
        least = np.full(len(values), NO_ID)
        np.minimum.at(least, place, np.concatenate(ids))
        return returned(table, [x[least[np.searchsorted(values, x)] < own] for x, own in zip(sets, ids, strict=True)])

    def cut(table: pa.Table, earlier: pa.Table) -> pa.Table:
        held, own = bytes_of(table), ids_of(table)
        windows = Windows(held, size)
        at, text, values = windows.all()
        known, place = np.unique(values, return_inverse=True)
        least = np.full(len(known), NO_ID)
        np.minimum.at(least, place, own[text])
        gone = (least[place] < own[text]) | among(values, hash_set(earlier, np.uint64))
        steps = np.zeros(len(windows.words) + 1, np.int64)
        steps[at[gone]] += 1
        steps[at[gone] + size] -= 1
        removed = np.cumsum(steps)[:-1] > 0
        kept = []
        for k, (a, b) in enumerate(zip(windows.ends, windows.ends[1:], strict=False)):
            words = held[k].split()
            kept.append(b" ".join(w for w, r in zip(words, removed[a:b], strict=True) if not r) if removed[a:b].any() else b" ".join(words))
        counts = np.diff(np.concatenate([[0], np.cumsum(removed)])[windows.ends])
        return pa.table(
            [table["doc_id"].cast(pa.int64()), pa.array(np.diff(windows.ends)), pa.array(counts), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )

    sent, back = "part int, text_group int, hashes binary, ids binary", "text_group int, hashes binary"
    by_text = texts.groupBy("text_group")
    common = by_text.applyInArrow(anchors, sent).groupBy("part").applyInArrow(repeated, back)
    found = by_text.cogroup(common.groupBy("text_group")).applyInArrow(candidates, sent)
    known = found.groupBy("part").applyInArrow(earlier, back)
    return by_text.cogroup(known.groupBy("text_group")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are repeats of 13 words or more, and a digest of the words kept."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
