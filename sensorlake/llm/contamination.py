"""Benchmark items that leaked into training documents.

The test items are the indexed side: an inverted index with BM25 impacts and block
maxima. Every passage of every document is a query. Impacts are divided by the
score that an item gives itself, so one threshold fits short and long items. A
passage whose terms cannot reach it by their largest impacts is done at once; the
others skip blocks in the same way and retrieve all items above it. A retrieved
item counts as a leak if enough of its question and of its answer stand there.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.blockmax import BlockMaxIndex
from sensorlake.llm.rows import add_columns, plain_words, texts_of, word_ids
from sensorlake.sources.tables import read_table
from sensorlake.workspace import saved

LEAKS = "array<struct<item_id: long, score: double, question: double, answer: double, word: int>>"
GRAM = 3
#: Text of test items that one pass over the documents holds in memory; more items take more passes.
ITEM_BYTES = 4_000_000
STEP = 32  # words; passages of two steps suit items of up to 64 words, longer items have longer ones
CELLS = 4_000_000  # numbers in a table of largest impacts, or of their sums over passages


def words_of(text: str) -> list[bytes]:
    """The words of a text in lower case, all scripts included."""
    return plain_words(text.lower().encode())


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence is the answer; a text of one sentence has its last third of words as the answer."""
    sentences = [x for x in re.split(r"(?<=[.!?])\s+", text.strip()) if words_of(x)]
    if len(sentences) > 1:
        return " ".join(sentences[:-1]), sentences[-1]
    words = text.split()
    cut = len(words) - max(1, len(words) // 3)
    return " ".join(words[:cut]), " ".join(words[cut:])


def grams(ids: np.ndarray, n_terms: int, size: int) -> np.ndarray:
    """Numbers of the word runs of ``size``; runs with a word outside the vocabulary (-1) are left out."""
    n = len(ids) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    codes, known = np.zeros(n, np.int64), np.ones(n, bool)
    for k in range(size):
        codes = codes * n_terms + ids[k : k + n]
        known &= ids[k : k + n] >= 0
    return codes[known]


def step_for(n_words: int) -> int:
    """Half the length of the passages in which an item of ``n_words`` is looked for; they hold the whole item."""
    return STEP << (max(0, -(-n_words // (2 * STEP)) - 1)).bit_length()


@dataclass
class Item:
    item_id: int
    question: np.ndarray
    answer: np.ndarray
    size: int  # of its word runs: GRAM, or fewer for a very short part


class LengthGroup:
    """BM25 index of the items that are looked for in passages of one length, each item's own score being 1."""

    def __init__(self, step: int, items: list[Item], ids: list[np.ndarray], idf: np.ndarray, mean: float, width: int, k1: float, b: float):
        self.step, self.items, self.n_terms = step, items, len(idf)
        rows, terms, impacts = [], [], []
        for row, words in enumerate(ids):
            t, c = np.unique(words, return_counts=True)
            own = idf[t] * c * (k1 + 1) / (c + k1 * (1 - b + b * len(words) / mean))
            rows.append(np.full(len(t), row)), terms.append(t), impacts.append(own / own.sum())
        self.index = BlockMaxIndex(*map(np.concatenate, (rows, terms, impacts)), len(items), self.n_terms, width)

    def passages(self, ids: np.ndarray, ends: np.ndarray, least_score: float) -> list[tuple[int, np.ndarray]]:
        """Texts with the first words of their passages that can hold an item; passages of two steps start at each step."""
        steps = -(-np.diff(ends) // self.step) + 1  # with an empty one between texts
        first_step = np.cumsum(steps) - steps
        text_of = np.repeat(np.arange(len(steps)), np.diff(ends))
        places = first_step[text_of] + (np.arange(len(ids)) - ends[text_of]) // self.step
        known = ids >= 0
        pairs = np.sort(places[known] * self.n_terms + ids[known])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]  # each word counts once in a step
        place, terms = pairs // self.n_terms, pairs % self.n_terms
        reach = np.zeros(int(steps.sum()), np.float32)  # the most that an item can score in each passage
        many = max(1, CELLS // (self.index.blocks * self.step))
        for first in range(0, len(reach), many):
            a, b = np.searchsorted(place, [first, first + many + 1])
            if a < b:
                sums = np.zeros((many + 1, self.index.blocks), np.float32)
                starts = np.flatnonzero(np.diff(place[a:b], prepend=-1))
                sums[place[a:b][starts] - first] = np.add.reduceat(self.index.most[terms[a:b]], starts, axis=0)
                reach[first : first + many] = (sums[:-1] + sums[1:]).max(axis=1)[: len(reach) - first]
        hits = np.flatnonzero(reach >= least_score * (1 - 1e-5))
        texts = np.searchsorted(first_step, hits, side="right") - 1
        return [(int(text), (hits[texts == text] - first_step[text]) * self.step) for text in np.unique(texts)]

    def verified(self, ids: np.ndarray, starts: np.ndarray, least_score: float, least_overlap: float) -> list[dict]:
        """The items retrieved by the passages at ``starts`` whose two parts are found around there."""
        best: dict[int, dict] = {}
        for start in starts:
            terms = np.unique(ids[start : start + 2 * self.step])
            terms = terms[terms >= 0]
            for row, score in self.index.above(terms, np.ones(len(terms)), least_score):
                item = self.items[row]
                around = grams(ids[max(0, start - self.step) : start + 3 * self.step], self.n_terms, item.size)
                shares = [float(np.isin(part, around).mean()) if len(part) else 0.0 for part in (item.question, item.answer)]
                if min(shares) >= least_overlap and score > best.get(row, {"score": 0})["score"]:
                    best[row] = {"item_id": item.item_id, "score": score, "question": shares[0], "answer": shares[1], "word": int(start)}
        return [best[row] for row in sorted(best)]


class ItemIndex:
    """Test items by length. ``weights`` has the BM25 weight of each of their words, ``mean`` the mean length of all items."""

    def __init__(self, items: list[tuple[int, str]], weights: dict[bytes, float], mean: float, k1: float = 1.2, b: float = 0.75):
        self.terms = {w: i for i, w in enumerate(sorted(weights))}
        self.vocabulary = pa.array(list(self.terms), pa.binary()).cast(pa.string())
        idf = np.array([weights[w] for w in self.terms])
        groups: dict[int, tuple[list, list]] = {}
        for item_id, text in sorted(items, key=lambda x: (len(x[1]), x)):  # items of one length share blocks: tighter bounds
            words = self.ids(words_of(text))
            parts = [self.ids(words_of(x)) for x in question_and_answer(text)]
            size = max(1, min(GRAM, *map(len, parts)))
            group = groups.setdefault(step_for(len(words)), ([], []))
            group[0].append(Item(item_id, *(np.unique(grams(x, len(idf), size)) for x in parts), size))
            group[1].append(words)
        width = max(4, -(-len(items) * len(idf) // CELLS))
        self.groups = [LengthGroup(step, *group, idf, mean, width, k1, b) for step, group in sorted(groups.items())]

    def ids(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.terms.__getitem__, words), np.int64, len(words))

    def leaks(self, texts: list[str], least_score: float, least_overlap: float) -> list[list[dict]]:
        ids, ends = word_ids([x.lower().encode() for x in texts], self.vocabulary)
        out: list[list[dict]] = [[] for _ in texts]
        for group in self.groups:
            for text, starts in group.passages(ids, ends, least_score):
                out[text] += group.verified(ids[ends[text] : ends[text + 1]], starts, least_score, least_overlap)
        return out


def find_leaks(
    documents: DataFrame, items: DataFrame, least_score: float = 0.5, least_overlap: float = 0.6
) -> DataFrame:
    """``documents`` with ``leaks``: the items of ``items`` (item_id, text) found in each text.

    A leak has the item's BM25 score in its best passage as a share of the item's own
    score, the shares of its question's and its answer's word runs found around
    there, and the passage's first word. How long the passages are follows from the
    item's own length, and words are weighed over all items. All rows and columns are
    kept. Null and empty texts have no leaks and empty items leak nowhere; repeated
    items are reported each; texts and items may have any length. Items are held in
    memory in parts of bounded size, with a pass over the documents for each part.
    """
    words = add_columns(
        items.select(F.col("item_id").cast("long"), "text"), {"words": "array<binary>"},
        lambda batch: [[words_of(x) for x in texts_of(batch)]],
    )
    items = saved(words.where(F.size("words") > 0).withColumn("row", F.monotonically_increasing_id()), "test-items")
    n_items, mean, total = items.agg(F.count(F.lit(1)), F.avg(F.size("words")), F.sum(F.octet_length("text") + 100)).first()
    found = items.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    parts = -(-(total or 0) // ITEM_BYTES)
    out = documents.withColumn("leaks", F.array().cast(LEAKS))
    for k in range(parts):
        part = items.where(F.pmod(F.xxhash64("row"), F.lit(parts)) == k)
        rows = [(-1 if r.item_id is None else r.item_id, r.text) for r in part.select("item_id", "text").collect()]
        counts = found.join(part.select(F.explode("words").alias("word")), "word", "left_semi").collect()
        if rows:
            weights = {bytes(r.word): math.log1p((n_items - r.n + 0.5) / (r.n + 0.5)) for r in counts}
            index = documents.sparkSession.sparkContext.broadcast(ItemIndex(rows, weights, mean))  # a part of bounded size
            out = _with_leaks(out, index, least_score, least_overlap)
            if parts > 1:  # one part's index in memory at a time
                out = saved(out, "leaks")
                index.unpersist()
    return out


def _with_leaks(documents: DataFrame, index: Broadcast, least_score: float, least_overlap: float) -> DataFrame:
    def search(batch: pa.RecordBatch) -> list[list]:
        return [index.value.leaks(texts_of(batch), least_score, least_overlap)]

    found = add_columns(documents, {"more_leaks": LEAKS}, search, most_bytes=1_000_000)
    return found.withColumn("leaks", F.concat("leaks", "more_leaks")).drop("more_leaks")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each document and test item that it contains."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_leaks(documents, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks")).withColumnRenamed("word", "passage_word")
