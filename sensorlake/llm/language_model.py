"""A hashed maximum-entropy language model that scores every text.

Words are the leaves of a binary tree of nested classes: the first levels follow from
a word's last two bytes, the others from its hash. The probability of a leaf is the
product of the choices on the way to it, a two-way softmax each, over hashed features
of the tokens before: the last word, the last ending, the one before that, and both
endings. Words that share a leaf divide it by their counts in all training texts.

Training starts from the plain counts. In each round all partitions add up gradients
and curvatures of all weights over all their tokens, and every weight takes one step
by the sums; so the result does not depend on how the texts are partitioned.

The weights grow with the cube root of the training tokens: 8 MB at 100 million tokens,
about 512 MB at 16 trillion. They are the only part of the model that every task holds.
Word counts are kept as sorted ranges of word hashes. Texts are dealt into groups of
bounded size that ask each range for the counts of their own words, so no task or
driver ever holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.repeats import GROUP_BYTES, dealt, group_of
from sensorlake.llm.rows import bytes_of, from_byte_planes, hashed_words, slices
from sensorlake.sources.tables import read_table
from sensorlake.workspace import saved

LEVELS = 12
LEAVES = 1 << LEVELS
ENDINGS = np.uint64((1 << 12) - 1)  # the bits of a token that depend on its last two bytes only
HALF = np.uint64((1 << LEVELS // 2) - 1)
END = np.uint64(0xA5A5A5A5A5A5A5A5)
WEIGHTS_PER_ROOT = 4096
BATCH = 1 << 13
RATE = 0.4
DAMPING = 5.0  # keeps the weights of rare features small
STEEPEST = 12.0
BLOCK = 1 << 14
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xC4CEB9FE1A85EC53, 0xFF51AFD7ED558CCD)]


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed tokens of texts in lower case, each text with its end, and where the texts start and end."""
    hashes, tails, ends = hashed_words([x.lower() for x in texts])
    hashes = hashes & ~ENDINGS | tails.astype(np.uint64) * MIX[0] >> np.uint64(40) & ENDINGS
    return np.insert(hashes, ends[1:], END), ends + np.arange(len(ends))


def leaves_of(tokens: np.ndarray) -> np.ndarray:
    return ((tokens & HALF) << np.uint64(LEVELS // 2) | tokens >> np.uint64(20) & HALF).astype(np.int64)


def features_of(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Four hashed features for each token: the token before, its ending, the ending before that, both endings."""
    before, skipped = np.zeros_like(tokens), np.zeros_like(tokens)
    before[1:], skipped[2:] = tokens[:-1], tokens[:-2]
    starts = ends[:-1]
    before[starts] = skipped[starts] = 0
    skipped[np.minimum(starts + 1, len(tokens) - 1)] = 0
    last, earlier = before & ENDINGS, skipped & ENDINGS
    mixed = [before + np.uint64(1), last + np.uint64(1), earlier + np.uint64(1), (last << np.uint64(12) | earlier) + np.uint64(1)]
    return np.stack([(x * m ^ x * m >> np.uint64(29)) * MIX[0] >> np.uint64(32) for x, m in zip(mixed, MIX, strict=True)]).astype(np.int64)


def prior_of(leaf_sizes: np.ndarray) -> np.ndarray:
    """For each inner node of the tree the log odds of its second branch, by the sizes of the leaves below."""
    sizes = np.concatenate([np.zeros(LEAVES), leaf_sizes])
    for node in range(LEAVES - 1, 0, -1):
        sizes[node] = sizes[2 * node] + sizes[2 * node + 1]
    return np.concatenate([[0], np.log(sizes[3::2] / sizes[2::2])]).astype(np.float32)


def choices(
    weights: np.ndarray, prior: np.ndarray, features: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Level by level: the places of each token's weights, the log odds of the second branch, and whether it is taken.

    The seven nodes of three levels lie side by side for each feature, which spares the processor's cache.
    """
    path = leaves | LEAVES
    for level in range(LEVELS, 0, -1):
        node, below = path >> level, (LEVELS - level) % 3
        if not below:
            starts = (features ^ (node * 0x2545F491 ^ node << 17)) & (len(weights) - 8)
        places = starts | (node & (1 << below) - 1 | 1 << below)
        odds = prior[node]
        for place in places:
            odds = odds + weights[place]
        yield places, np.clip(odds, -STEEPEST, STEEPEST), (path >> level - 1 & 1).astype(np.float32)


def leaf_logs(weights: np.ndarray, prior: np.ndarray, features: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Natural logarithms of the probability of each token's leaf given its features."""
    logs = np.zeros(len(leaves))
    for k in range(0, len(leaves), BATCH):
        for _, odds, taken in choices(weights, prior, features[:, k : k + BATCH], leaves[k : k + BATCH]):
            logs[k : k + BATCH] -= np.log1p(np.exp(odds * (1 - 2 * taken)))
    return logs


def add_slopes(
    sums: np.ndarray, weights: np.ndarray, prior: np.ndarray, tokens: np.ndarray, ends: np.ndarray
) -> None:
    """Add the gradient of the tokens' log probability to the real part of ``sums``, its curvature to the imaginary part.

    One complex number for both halves the scattered writes, which take most of the time.
    """
    features, leaves = features_of(tokens, ends), leaves_of(tokens)
    for k in range(0, len(tokens), BATCH):
        for places, odds, taken in choices(weights, prior, features[:, k : k + BATCH], leaves[k : k + BATCH]):
            chance = 1 / (1 + np.exp(-odds))
            both = (taken - chance) + 1j * (chance * (1 - chance)).astype(np.float64)
            for place in places:
                np.add.at(sums, place, both)


def train(texts: DataFrame, prior: np.ndarray, size: int, rounds: int, learners: int) -> np.ndarray:
    """``size`` weights after ``rounds`` steps, each by sums over all texts."""
    spark, weights = texts.sparkSession, np.zeros(size, np.float32)
    sent = "block int, part int, sums binary"

    def total(table: pa.Table) -> pa.Table:
        sums = np.zeros(min(size, BLOCK), np.complex128)
        for x in table["sums"]:
            sums += np.frombuffer(x.as_buffer(), np.complex64)
        return pa.table([table["block"][:1], table["part"][:1], pa.array([sums.astype(np.complex64).tobytes()], pa.binary())], ["block", "part", "sums"])

    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums, part = np.zeros(size, np.complex128), TaskContext.get().partitionId() % 32
            for batch in slices(batches):
                add_slopes(sums, shared.value, prior, *tokens_of(bytes_of(batch)))
            for k in range(0, size, BLOCK):
                block = sums[k : k + BLOCK].astype(np.complex64)
                if block.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k // BLOCK], pa.int32()), pa.array([part], pa.int32()), pa.array([block.tobytes()], pa.binary())],
                        names=["block", "part", "sums"],
                    )

        found = texts.select("text").coalesce(learners).mapInArrow(learn, sent)
        found = found.groupBy("block", "part").applyInArrow(total, sent).groupBy("block").applyInArrow(total, sent)
        weights = weights.copy()
        for row in found.select("block", "sums").toLocalIterator():  # a block of weights at a time
            step = np.frombuffer(row.sums, np.complex64)
            weights[row.block * BLOCK :][: len(step)] += np.float32(RATE) * step.real / (step.imag + np.float32(DAMPING))
        shared.unpersist()
    return weights


def count_tokens(texts: DataFrame, ranges: int) -> DataFrame:
    """``(part, hashes, counts, tokens, words)``: a range of the vocabulary per row, with sums for each leaf."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 * GROUP_BYTES):
            values, counts = np.unique(tokens_of(bytes_of(batch))[0], return_counts=True)
            yield from dealt(0, values, ranges, counts).to_batches()

    def add(table: pa.Table) -> pa.Table:
        values, place = np.unique(
            np.concatenate([from_byte_planes(x, np.uint64) for x in table["hashes"].to_pylist()]), return_inverse=True
        )
        counts = np.concatenate([np.frombuffer(x, np.int64) for x in table["ids"].to_pylist()])
        counts = np.bincount(place, counts, len(values)).astype(np.int64)
        sums = [np.bincount(leaves_of(values), x, LEAVES).astype(np.int64) for x in (counts, np.ones(len(values)))]
        return pa.table({
            "part": table["part"][:1], "hashes": pa.array([values.tobytes()], pa.binary()),
            "counts": pa.array([counts.tobytes()], pa.binary()),
            "tokens": pa.array([sums[0]], pa.list_(pa.int64())), "words": pa.array([sums[1]], pa.list_(pa.int64())),
        })

    sent = texts.select("text").mapInArrow(count, "part int, text_group int, hashes binary, ids binary")
    return sent.groupBy("part").applyInArrow(
        add, "part int, hashes binary, counts binary, tokens array<long>, words array<long>"
    )


def score_texts(documents: DataFrame, training: Column, rounds: int = 2) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for each row of ``documents``.

    Learns from the rows where ``training`` holds. Tokens are words between ASCII
    white space, A-Z in lower case, and the end of the text; null texts have only
    that. base_score is the log10 probability by smoothed counts alone, score that of
    the whole model, whose leaves each keep one share for unseen words. Repeated
    rows are scored each; without training rows every token is unseen.
    """
    total = documents.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    groups = max(1, -(-total // GROUP_BYTES))
    taught = documents.where(training).select("text")
    vocabulary = saved(count_tokens(taught, groups), "vocabulary")
    sums = vocabulary.select(F.posexplode(F.arrays_zip("tokens", "words"))).groupBy("pos").agg(
        F.sum("col.tokens").alias("tokens"), F.sum("col.words").alias("words")
    ).collect()  # a row per leaf
    tokens, words = np.zeros(LEAVES), np.zeros(LEAVES)
    for r in sums:
        tokens[r.pos], words[r.pos] = r.tokens, r.words
    in_training, in_all = int(tokens.sum()), np.log10(tokens.sum() + words.sum() + 1)
    in_leaf, prior = np.log10(tokens + words + 1), prior_of(tokens + words + 1)
    size = 1 << int(WEIGHTS_PER_ROOT * np.cbrt(in_training + 1)).bit_length()
    learners = max(1, total // (32 * size))  # each reads at least four times as much as it sends
    shared = documents.sparkSession.sparkContext.broadcast(train(taught, prior, size, rounds, learners))

    number = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(groups)).cast("int")
    texts = documents.select("doc_id", "text", number.alias("text_group")).groupBy("text_group")

    def ask(table: pa.Table) -> pa.Table:
        return dealt(group_of(table), np.unique(tokens_of(bytes_of(table))[0]), groups)

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        values = np.concatenate([*(np.frombuffer(x, np.uint64) for x in known["hashes"].to_pylist()), np.zeros(1, np.uint64)])
        counts = np.concatenate([*(np.frombuffer(x, np.int64) for x in known["counts"].to_pylist()), np.zeros(1, np.int64)])
        out = []
        for x in asked["hashes"].to_pylist():
            hashes = from_byte_planes(x, np.uint64)
            place = np.minimum(np.searchsorted(values[:-1], hashes), max(len(values) - 2, 0))
            out.append(np.where(values[place] == hashes, counts[place], 0).tobytes())
        return pa.table([asked["text_group"], asked["part"], pa.array(out, pa.binary())], ["text_group", "part", "counts"])

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, ends = tokens_of(bytes_of(table))
        values, place = np.unique(tokens, return_inverse=True)
        answers = answers.sort_by("part")  # ranges in order: the counts of ``values``
        counts = np.concatenate([np.frombuffer(x, np.int64) for x in answers["counts"].to_pylist()])[place]
        leaves, share = leaves_of(tokens), np.log10(counts + 1)
        model = share - in_leaf[leaves] + leaf_logs(shared.value, prior, features_of(tokens, ends), leaves) / np.log(10)
        sums = [np.add.reduceat(x, ends[:-1]) for x in ((counts > 0).astype(np.int64), share - in_all, model)]
        return pa.table({
            "doc_id": table["doc_id"].cast(pa.int64()), "n_tokens": np.diff(ends), "n_known": sums[0],
            "train_tokens": np.full(len(ends) - 1, in_training), "base_score": sums[1], "score": sums[2],
        })

    asked = texts.applyInArrow(ask, "part int, text_group int, hashes binary")
    answers = asked.groupBy("part").cogroup(vocabulary.select("part", "hashes", "counts").groupBy("part")).applyInArrow(
        answer, "text_group int, part int, counts binary"
    )
    return texts.cogroup(answers.groupBy("text_group")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, learnt from about six sevenths of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scored = score_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
