"""Documents whose word shingles overlap, as classes with the number of each document's links.

Texts with the same set of shingles are merged first. MinHash bands then name the
documents that can be similar, and those named together, directly or through others,
form a cluster. Within a cluster every pair is judged: MinHash values are compared a
few at a time, a pair is dropped as soon as the posterior probability of reaching the
threshold is below a tolerance, and the rest are verified on their shingles. Large
clusters are cut into blocks, each pair of blocks being a group of its own, and a
group returns one row per document, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.rows import WordHashes, plain_words, slices, texts_of, window_hashes
from sensorlake.operators.graph import connected_components
from sensorlake.sources.tables import read_table
from sensorlake.workspace import saved

BANDS, BAND = 36, 5  # of pairs at a similarity of 0.8, six in ten million share no band
STEP = 30  # MinHash values compared at a time
#: Documents and shingles of a block; a group holds two blocks.
BLOCK_ROWS, BLOCK_SHINGLES = 400, 1_000_000

_random = np.random.default_rng(20240229)
FACTORS = _random.integers(1, 1 << 63, BANDS * BAND, np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 1 << 63, BANDS * BAND, np.uint64)

SHINGLE_ROWS = "row long, doc_id long, text_hash long, same binary, size int, bands array<long>, shingles binary"


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The set of hashed word runs, sorted; a text with fewer words is one run.

    Hashes have 32 bits: a text of n runs loses about n * n / 2**33 of them.
    """
    return np.unique((window_hashes(words, min(size, len(words)) or 1) >> np.uint64(32)).astype(np.uint32))


def minhashes(values: np.ndarray) -> np.ndarray:
    low = np.full(len(FACTORS), ~np.uint64(0))
    for k in range(0, len(values), 512):
        np.minimum(low, (values[k : k + 512, None].astype(np.uint64) * FACTORS + SHIFTS).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def bands_of(signature: np.ndarray) -> list[int]:
    parts = signature.reshape(BANDS, BAND)
    return [xxhash.xxh3_64_intdigest(x.tobytes(), seed=k) - (1 << 63) for k, x in enumerate(parts)]


def shingle_rows(documents: DataFrame, size: int) -> DataFrame:
    """A row per document with its own number, its shingles, their digest and MinHash bands."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, hashes = TaskContext.get().partitionId() << 36, WordHashes()
        for batch in slices(batches):
            sets = [shingles(hashes.of(plain_words(x.lower().encode())), size) for x in texts_of(batch)]
            raw = [x.tobytes() for x in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(sets))), batch["doc_id"].cast(pa.int64()), batch["text_hash"],
                 pa.array([xxhash.xxh3_128_digest(x) if x else None for x in raw], pa.binary()),
                 pa.array([len(x) for x in sets], pa.int32()),
                 pa.array([bands_of(minhashes(x)) if len(x) else [] for x in sets], pa.list_(pa.int64())),
                 pa.array(raw, pa.binary())],
                names=["row", "doc_id", "text_hash", "same", "size", "bands", "shingles"],
            )
            row += len(sets)

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, SHINGLE_ROWS)


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """After each STEP of MinHash values: with fewer matches a pair reaches ``threshold`` less likely than ``tolerance``.

    With a uniform prior, m matches among n values leave a beta posterior, whose tail
    is the probability of at most m successes in n + 1 trials at the threshold.
    """
    out = []
    for n in range(STEP, BANDS * BAND + 1, STEP):
        tail, m = 0.0, 0
        while True:
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if tail >= tolerance:
                break
            m += 1
        out.append(m)
    return out


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float, least: list[int]):
    """The pairs of ``left`` and ``right`` whose sets have a Jaccard similarity of ``threshold`` or more."""
    sizes = np.array([len(x) for x in sets])
    near = np.minimum(sizes[left], sizes[right]) >= threshold * np.maximum(sizes[left], sizes[right])
    left, right = left[near], right[near]
    signatures = np.stack([minhashes(x) for x in sets])
    matches = np.zeros(len(left), np.int64)
    for step, enough in enumerate(least):
        part = signatures[:, step * STEP : (step + 1) * STEP]
        for k in range(0, len(left), 100_000):  # bounds the memory
            matches[k : k + 100_000] += (part[left[k : k + 100_000]] == part[right[k : k + 100_000]]).sum(axis=1)
        alive = matches >= enough
        left, right, matches = left[alive], right[alive], matches[alive]
    shared = np.zeros(len(left), np.int64)
    if len(left) <= 3 * len(sets):
        for k, (a, b) in enumerate(zip(left, right, strict=True)):
            places = np.minimum(np.searchsorted(sets[b], sets[a]), len(sets[b]) - 1)
            shared[k] = (sets[b][places] == sets[a]).sum()
    else:
        values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, common = np.repeat(np.arange(len(sets)), sizes), np.cumsum(count > 1) - 1
        held = count[place] > 1  # a shingle of one document is shared with none
        row, column = row[held], common[place[held]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        total = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int((count > 1).sum()), 4096):
            a, b = np.searchsorted(column, [first, first + 4096])
            has = np.zeros((len(sets), 4096), np.float32)
            has[row[a:b], column[a:b] - first] = 1
            total += has @ has.T
        shared = total[left, right].astype(np.int64)
    real = shared >= threshold * (sizes[left] + sizes[right] - shared) - 1e-9
    return left[real], right[real]


def lowest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that links lead to."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, left, low[right])
        np.minimum.at(new, right, low[left])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def linked_rows(members: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """``(row, low, links)`` for each document with links in a group: their number, and the first row they lead to.

    ``members`` has a row per document and group: cluster, a and b (its two blocks),
    block (the document's), row, copies and shingles. Groups are sorted, so that a
    task holds one at a time.
    """
    least = least_matches(threshold, tolerance)

    def judge(group: pa.Table) -> pa.RecordBatch:
        block, copies, rows = (group[k].to_numpy() for k in ("block", "copies", "row"))
        sets = [np.frombuffer(x, np.uint32) for x in group["shingles"].to_pylist()]
        if group["a"][0] == group["b"][0]:
            left, right = np.triu_indices(len(sets), 1)
        else:
            one, other = np.flatnonzero(block == group["a"][0].as_py()), np.flatnonzero(block == group["b"][0].as_py())
            left, right = np.repeat(one, len(other)), np.tile(other, len(one))
        if len(left):
            left, right = similar_pairs(sets, left, right, threshold, least)
        links = np.bincount(left, copies[right], len(sets)) + np.bincount(right, copies[left], len(sets))
        low, found = lowest_linked(len(sets), left, right), links > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(rows[found]), pa.array(rows[low][found]), pa.array(links[found].astype(np.int64))], names=["row", "low", "links"]
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in slices(batches):
            keys = np.column_stack([batch[k].to_numpy() for k in ("cluster", "a", "b")])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for first, end in zip(cuts, cuts[1:], strict=False):
                if held and tuple(keys[first]) != last:
                    yield judge(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(first, end - first))
                last = tuple(keys[first])
        if held:
            yield judge(pa.Table.from_batches(held))

    keys = ["cluster", "a", "b"]
    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "row long, low long, links long")


def near_copies(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5, tolerance: float = 1e-6
) -> DataFrame:
    """``(doc_id, class_id, n_links)`` for each row of ``documents``.

    Two documents are linked if the Jaccard similarity of their sets of word runs is
    ``threshold`` or more. class_id is the smallest doc_id among all that links lead
    to; n_links counts the linked documents, copies included. Words are compared in
    lower case without punctuation. Texts without words have no links. Repeated rows
    are copies of each other. A null doc_id is never the smallest, unless all are null.
    """
    return text_classes(documents, threshold, shingle_words, tolerance).drop("text_hash")


def text_classes(documents: DataFrame, threshold: float, shingle_words: int, tolerance: float) -> DataFrame:
    """:func:`near_copies` with a hash of each row's text, which tells apart rows that share a doc_id."""
    rows = saved(shingle_rows(documents, shingle_words), "shingles")
    texts = saved(
        rows.where("same is not null").groupBy("same").agg(
            F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("least_id"),
            F.first("size").alias("size"), F.first("bands").alias("bands"),
        ),
        "distinct-texts",
    )
    bands = texts.select("row", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("row").alias("hub"), F.max("row").alias("other")).where("hub < other")
    clusters = connected_components(bands.join(hubs, "band"), "row", "hub")
    placed = clusters.select(F.col("node").alias("row"), F.col("component").alias("cluster")).join(
        texts.select("row", "copies", "size"), "row"
    )
    blocks = placed.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    members = (
        placed.join(blocks, "cluster").withColumn("block", block)
        .join(rows.select("row", "shingles"), "row")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "row", "copies", "shingles")
    )
    linked = saved(linked_rows(members, threshold, tolerance), "linked")
    classes = connected_components(linked, "row", "low")
    links = linked.groupBy("row").agg(F.sum("links").alias("links"))
    described = (
        texts.select("same", "row", "copies", "least_id").join(links, "row", "left")
        .join(classes.withColumnRenamed("node", "row"), "row", "left")
        .select("same", "copies", "least_id", "links", F.coalesce("component", "row").alias("class"))
    )
    named = described.groupBy("class").agg(F.min("least_id").alias("class_id"))
    described = described.join(named, "class").select(
        "same", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return rows.select("doc_id", "text_hash", "same").join(described, "same", "left").select(
        "doc_id", "text_hash", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5, tolerance: float = 1e-6
) -> DataFrame:
    """``documents`` with one document of each class of near copies, the one with the smallest doc_id.

    All columns are kept. Repeated rows of one document stay once. Rows that share a
    doc_id but not their text are judged each. Rows with a null doc_id stay.
    """
    classes = text_classes(documents, threshold, shingle_words, tolerance)
    dropped = classes.where("class_id <> doc_id").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    text = "_text_hash"
    left = documents.withColumn(text, F.xxhash64("text")).join(
        dropped, (F.col("doc_id") == F.col("_id")) & (F.col(text) == F.col("_hash")), "left_anti"
    )
    return left.dropDuplicates(["doc_id", text]).drop(text)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document and how many documents it is linked to."""
    return near_copies(read_table(spark, folder, "documents"))
