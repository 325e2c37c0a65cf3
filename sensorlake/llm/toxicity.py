"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

A bounded number of labelled texts serve as examples, with all their words; a word weighs
more the fewer of all documents have it and the more it goes with a label. Each document
is compared with every example. The votes of the nearest, weighted by cosine and by how
many labelled documents an example stands for, are calibrated on the examples themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.rows import WORD_BYTES, add_columns, bytes_of, hashed_words, ranges, slices
from sensorlake.sources.tables import read_table
from sensorlake.workspace import saved

SCORES = {"score": "double", "predicted": "int", "neighbours": "array<struct<doc_id: long, label: int, cosine: double>>"}

COMMON = 16  # a term is common if more than one in so many examples has it
TEXTS = 128  # compared at a time


class NearestExamples:
    """Labelled examples as unit TF-IDF vectors over all their terms, and their calibrated votes.

    ``terms`` are sorted word hashes with their ``idf``; an example is its doc_id, label,
    places in ``terms``, counts, and the number of labelled documents with its text.
    ``weights`` has the number of labelled documents that each of those stands for, by label.
    """

    def __init__(self, terms: np.ndarray, idf: np.ndarray, examples: list[tuple], weights: tuple[float, float], k: int):
        self.terms, self.k, self.n = terms, k, len(examples)
        self.doc_ids = np.array([e[0] for e in examples], np.int64)
        self.labels = np.array([e[1] for e in examples], np.int64)
        copies = np.array([e[4] for e in examples], np.int64)
        self.stands_for = np.array(weights, np.float64)[self.labels] * copies
        self.stands_for *= self.n / max(self.stands_for.sum(), 1e-12)
        flat = lambda parts, kind: np.concatenate([*parts, []]).astype(kind)
        places = flat([e[2] for e in examples], np.int64)
        rows = np.repeat(np.arange(self.n), [len(e[2]) for e in examples])
        found, texts = (np.bincount(places, n, len(terms)).astype(np.int64) for n in (None, copies[rows]))
        held = [np.bincount(places, copies[rows] * (self.labels[rows] == y), len(terms)) for y in (0, 1)]
        self.weight = idf * label_evidence(held, np.bincount(self.labels, copies, 2))
        impacts = flat([self.unit(e[2], e[3]) for e in examples], np.float32)
        # Terms of many examples are rows of a full matrix, the others inverted lists.
        common = found > max(self.n // COMMON, 1)
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        self.matrix = np.zeros((int(common.sum()), self.n), np.float32)
        full = common[places]
        self.matrix[self.column[places[full]], rows[full]] = impacts[full]
        order = np.argsort(places[~full], kind="stable")
        self.rows, self.impacts = rows[~full][order].astype(np.int32), impacts[~full][order]
        self.first = np.concatenate([[0], np.cumsum(np.where(common, 0, found))])

        self.base = float((self.stands_for * self.labels).sum() / max(self.n, 1))
        votes = []
        for at in range(0, self.n, TEXTS):
            part = examples[at : at + TEXTS]
            # Words that no other text has are unknown, as they would be in a new text; a text with copies has those.
            known = [(e[2][texts[e[2]] > 1], e[3][texts[e[2]] > 1]) for e in part]
            votes += [self.vote(*x) for x in self.nearest(known, np.where(copies[at : at + TEXTS] > 1, -1, np.arange(at, at + len(part))))]
        self.slope, self.shift = calibration(np.array(votes), self.labels, self.stands_for)

    def unit(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(np.maximum(counts, 1))) * self.weight[terms]
        return weights / max(np.sqrt((weights**2).sum()), 1e-12)

    def nearest(self, texts: list[tuple], but: Iterable[int] = ()) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text's terms and counts the ``k`` examples with the highest cosines over 0, without that of ``but`` (-1: all)."""
        vectors = [(terms, self.unit(terms, counts).astype(np.float32)) for terms, counts in texts]
        asked = np.zeros((len(texts), len(self.matrix)), np.float32)
        for i, (terms, weights) in enumerate(vectors):
            full = self.column[terms] >= 0
            asked[i, self.column[terms[full]]] = weights[full]
        own = list(but)
        for i, ((terms, weights), cosines) in enumerate(zip(vectors, asked @ self.matrix, strict=True)):
            lengths = self.first[terms + 1] - self.first[terms]
            at = ranges(self.first[terms], lengths)
            cosines = cosines + np.bincount(self.rows[at], np.repeat(weights, lengths) * self.impacts[at], self.n)
            if own and own[i] >= 0:
                cosines[own[i]] = 0
            least = np.partition(cosines, -self.k)[-self.k] if self.n > self.k else 0
            rows = np.flatnonzero((cosines >= least) & (cosines > 0))
            rows = rows[np.lexsort((rows, -cosines[rows]))][: self.k]
            yield rows, cosines[rows]

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """The share of label 1 by cosine; one neighbour's weight stands for the share among all labelled documents."""
        weights = cosines * self.stands_for[rows]
        return float((weights @ self.labels[rows] + self.base) / (weights.sum() + 1))

    def score(self, texts: list[bytes]) -> list[list]:
        scores, near = [], []
        for at in range(0, len(texts), TEXTS):
            counted = []
            for hashes, counts in term_counts(texts[at : at + TEXTS]):
                places = places_of(hashes, self.terms)
                counted.append((places[places >= 0], counts[places >= 0]))
            for rows, cosines in self.nearest(counted):
                scores.append(float(1 / (1 + np.exp(-(self.slope * self.vote(rows, cosines) + self.shift)))))
                near.append([
                    {"doc_id": int(d), "label": int(y), "cosine": float(c)}
                    for d, y, c in zip(self.doc_ids[rows], self.labels[rows], cosines, strict=True)
                ])
        return [scores, [int(x >= 0.5) for x in scores], near]


def label_evidence(held: list[np.ndarray], sizes: np.ndarray, prior: float = 2.0) -> np.ndarray:
    """How strongly each term goes with a label: the log of the ratio of its shares in the two, never quite 0.

    ``prior`` examples of either label's share are added, so a term that few examples hold counts
    by what they show, and one without any tie still counts a little.
    """
    n = np.maximum(sizes, 1)
    shares = [(held[y] + prior * n[y] / n.sum()) / n[y] for y in (0, 1)]
    return np.abs(np.log(shares[1] / shares[0])) + 0.01


def term_counts(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sorted hashes of each text's plain words and how often each occurs."""
    hashes, _, ends = hashed_words([x.translate(WORD_BYTES) for x in texts])
    for first, last in zip(ends[:-1], ends[1:], strict=True):
        yield np.unique(hashes[first:last], return_counts=True)


def places_of(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Positions of hashes in the sorted ``terms``, -1 for others."""
    if not len(terms):
        return np.full(len(hashes), -1)
    places = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[places] == hashes, places, -1)


def calibration(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1e-2) -> tuple[float, float]:
    """Slope and shift of a weighted logistic fit of the labels on the votes, by Newton steps."""
    if not len(votes):
        return 0.0, -1.0
    x, beta = np.column_stack([votes, np.ones(len(votes))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - penalty * beta
        beta += np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + penalty * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def example_terms(examples: DataFrame) -> DataFrame:
    """``(doc_id, label, copies, terms, counts)``: the hashes of each example's plain words and how often they occur."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counted = list(term_counts(bytes_of(batch)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["label"].cast(pa.int32()), batch["copies"].cast(pa.int64()),
                 pa.array([h.tobytes() for h, _ in counted], pa.binary()),
                 pa.array([n.astype(np.int32).tobytes() for _, n in counted], pa.binary())],
                names=["doc_id", "label", "copies", "terms", "counts"],
            )

    return examples.select("doc_id", "label", "copies", "text").mapInArrow(count, "doc_id long, label int, copies long, terms binary, counts binary")


def document_frequencies(documents: DataFrame, terms: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of texts, and for each of the terms how many of them hold it."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)  # bounded by the examples

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value) + 1, np.int64)  # the last one counts texts
        for batch in slices(batches):
            hashes, _, ends = hashed_words([x.translate(WORD_BYTES) for x in bytes_of(batch)])
            places = places_of(hashes, shared.value)
            text = np.repeat(np.arange(batch.num_rows), np.diff(ends))
            once = np.unique((text * len(held) + places)[places >= 0])
            held += np.bincount(once % len(held), minlength=len(held))
            held[-1] += batch.num_rows
        places = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(held[places])], names=["place", "n"])

    counted = documents.where("text is not null").select("text").mapInArrow(count, "place long, n long")
    found = counted.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(terms) + 1, np.int64)
    held[found["place"].to_numpy()] = found["n"].to_numpy()
    return int(held[-1]), held[:-1]


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, label, copies, size)`` for each distinct labelled text: its smallest doc_id, and how many rows have it.

    Where copies have different labels the more frequent one counts, and 1 if they are even.
    """
    wanted = labels.where("doc_id is not null and label in (0, 1)").dropDuplicates(["doc_id"])
    texts = documents.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("hash"), F.xxhash64(F.lit(1), "text").alias("hash2"), F.octet_length("text").alias("size")
    ).dropDuplicates(["doc_id"])
    return texts.join(wanted, "doc_id").groupBy("hash", "hash2").agg(
        F.min("doc_id").alias("doc_id"), (F.avg("label") >= 0.5).cast("int").alias("label"),
        F.count(F.lit(1)).alias("copies"), F.max("size").alias("size"),
    ).drop("hash", "hash2")


def learn_examples(
    documents: DataFrame, labels: DataFrame, per_label: int = 4000, k: int = 15, most_bytes: int = 64_000_000
) -> NearestExamples:
    """Examples from ``labels`` (doc_id, label 0 or 1) and the texts of ``documents``.

    At most ``per_label`` distinct texts of either label, and ``most_bytes`` of text, are
    examples, chosen by a hash of doc_id. Votes are weighted by how many labelled documents
    an example stands for, its copies and texts not chosen included, so scores do not
    depend on the sample's shares. Rows with a null id, label or text are left out.
    """
    texts = saved(labelled_texts(documents, labels), "labelled-texts")
    order = F.xxhash64("doc_id")
    some = texts.where("label = 0").orderBy(order).limit(per_label).unionByName(texts.where("label = 1").orderBy(order).limit(per_label))
    so_far = F.sum("size").over(Window.orderBy(order, "doc_id"))  # of 2 * per_label rows
    chosen = saved(some.withColumn("so_far", so_far).where(F.col("so_far") <= most_bytes).drop("so_far", "size"), "examples")
    totals, held = ({r.label: r.n for r in x.groupBy("label").agg(F.sum("copies").alias("n")).collect()} for x in (texts, chosen))
    weights = tuple(totals.get(y, 0) / max(held.get(y, 0), 1) for y in (0, 1))
    with_text = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    found = example_terms(with_text.dropDuplicates(["doc_id"])).toArrow().sort_by("doc_id")
    hashes = [np.frombuffer(x, np.uint64) for x in found["terms"].to_pylist()]
    terms = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
    n, held = document_frequencies(documents, terms)
    examples = [
        (doc, label, np.searchsorted(terms, h), np.frombuffer(c, np.int32), copies)
        for doc, label, copies, h, c in zip(
            *(found[x].to_pylist() for x in ("doc_id", "label", "copies")), hashes, found["counts"].to_pylist(), strict=True
        )
    ]
    return NearestExamples(terms, np.log((1 + n) / (1 + held)) + 1, examples, weights, k)


def score_toxicity(documents: DataFrame, examples: NearestExamples) -> DataFrame:
    """``documents`` with ``score`` (0 to 1), ``predicted`` (1 from 0.5) and the ``neighbours`` that voted.

    Texts without any word of the examples, empty and null ones among them, have no
    neighbours and get the score of the share of label 1. All rows are scored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(examples)  # bounded by the examples

    def run(batch: pa.RecordBatch) -> list[list]:
        return shared.value.score(bytes_of(batch))

    return add_columns(documents, SCORES, run)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from four fifths of the labels; ``held_out`` marks the other documents."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").cast("int").alias("label"))
    scored = score_toxicity(documents, learn_examples(documents, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "neighbours")
