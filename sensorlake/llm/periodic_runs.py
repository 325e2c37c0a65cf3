"""Detection of periodic runs: passages that repeat themselves with a fixed period.

Periods below ``SCANNED`` are found by comparing every word with the one so many words
on. Longer ones are found scale by scale. For periods from 2**k to 2**(k+1), the least
hash of word grams in every window of 2**(k-1) places is marked. Inside a run the same
grams are marked again one period later, so two equal marks at that distance seed a
run, which is then extended word by word.

Grams that lie in runs of a much shorter period would be marked over and over. They are
marked only where a window has no others. A run whose first period lies wholly in such a
shorter run shows no marks of its own, but has the end of that run in its middle; such
places are seeds as well. So all runs are found, whatever the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.llm.rows import BASE, INVERSE, add_columns, bytes_of, hashed_words

SCANNED = 32
SHORTEST = 12
PERIODIC = np.uint64(1 << 63)


def agreement(words: np.ndarray, i: int, j: int, step: int = 1) -> int:
    """How many words from ``i`` and from ``j`` > ``i`` on are the same, going forwards or (-1) backwards."""
    most = len(words) - j if step > 0 else i + 1
    done, size = 0, 64
    while done < most:
        size = min(size, most - done)
        if step > 0:
            differ = words[i + done : i + done + size] != words[j + done : j + done + size]
        else:
            differ = (words[i - done - size + 1 : i - done + 1] != words[j - done - size + 1 : j - done + 1])[::-1]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + size, size * 4
    return done


def prime_divisors(n: int) -> list[int]:
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return found + [n] * (n > 1)


def has_shorter_period(words: np.ndarray, start: int, end: int, period: int) -> bool:
    """True if a stretch of two periods or more has a shorter period too; that one divides ``period``."""
    return any(agreement(words[:end], start, start + period // r) >= end - start - period // r for r in prime_divisors(period))


def short_runs(words: np.ndarray, shortest: int) -> Iterator[tuple[int, int, int]]:
    """``(start, end, period)`` of all runs with a period below ``SCANNED``."""
    for period in range(1, min(SCANNED, len(words))):
        same = np.flatnonzero(words[:-period] == words[period:])
        cuts = np.flatnonzero(np.diff(same) != 1) + 1
        first, last = np.append(0, cuts), np.append(cuts, len(same)) - 1
        if not len(same):
            continue
        long = same[last] - same[first] + 1 >= max(shortest - period, period)
        for start, end in zip(same[first[long]].tolist(), (same[last[long]] + 1 + period).tolist(), strict=True):
            if not has_shorter_period(words, start, end, period):
                yield start, end, period


def extremes(values: np.ndarray, size: int, of: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``size`` neighbours; ``size`` is a power of two."""
    step = 1
    while step < size:
        values = of(values[:-step], values[step:])
        step *= 2
    return values


class Grams:
    """Hashes of stretches of words, taken from running sums."""

    def __init__(self, words: np.ndarray):
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * np.multiply.accumulate(np.full(len(words), BASE)), out=self.sums[1:])
        self.shift = np.multiply.accumulate(np.full(len(words), INVERSE))

    def at(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (self.sums[starts + sizes] - self.sums[starts]) * self.shift[starts]

    def all(self, size: int) -> np.ndarray:
        value = (self.sums[size:] - self.sums[:-size]) * self.shift[: len(self.sums) - size]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        return value ^ (value >> np.uint64(29))


def marked_pairs(grams: Grams, known: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal marks and their distances, from ``scale`` to twice that.

    ``known`` holds the runs of shorter periods.
    """
    size = scale // 2
    keys = grams.all(size) >> np.uint64(1)
    start, end, period = known.T
    inside = (period <= size // 2) & (end - start >= size)
    steps = np.zeros(len(keys) + 1, np.int64)
    np.add.at(steps, start[inside], 1)
    np.add.at(steps, end[inside] - size + 1, -1)
    keys[np.cumsum(steps)[:-1] > 0] |= PERIODIC
    least = extremes(keys, size, np.minimum)
    # A gram is marked if it is the least of some window around it, so if it equals the greatest of their leasts.
    edge = np.zeros(size - 1, np.uint64)
    marked = np.flatnonzero((keys == extremes(np.concatenate([edge, least, edge]), size, np.maximum)) & (keys < PERIODIC))
    order = np.argsort(keys[marked], kind="stable")
    marked, keys = marked[order], keys[marked][order]
    places, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for ahead in range(1, len(marked)):
        distance = marked[ahead:] - marked[:-ahead]
        near = (keys[ahead:] == keys[:-ahead]) & (distance < 2 * scale)
        if not near.any():  # equal grams that are not periodic lie apart, so this ends soon
            break
        near &= distance >= scale
        places.append(marked[:-ahead][near])
        distances.append(distance[near])
    return np.concatenate(places), np.concatenate(distances)


def long_runs(words: np.ndarray, known: np.ndarray, scale: int) -> Iterator[tuple[int, int, int]]:
    """``(start, end, period)`` of runs with periods from ``scale`` to twice that; some may come twice."""
    grams = Grams(words)
    at, period = marked_pairs(grams, known, scale)
    half = period // 2
    ahead, back = np.minimum(half, len(words) - at - period), np.minimum(half, at)
    # A run agrees with itself, one period on, for half a period before or after any place in it.
    likely = (ahead == half) & (grams.at(at, ahead) == grams.at(at + period, ahead))
    likely |= (back == half) & (grams.at(at - back, back) == grams.at(at + period - back, back))
    order = np.lexsort((at[likely], period[likely]))
    last, until = 0, 0
    for i, p in zip(at[likely][order].tolist(), period[likely][order].tolist(), strict=True):
        if p == last and i < until:
            continue
        first = i - agreement(words, i - 1, i + p - 1, -1) if i else 0
        last, until = p, i + agreement(words, i, i + p)
        if until - first >= p:
            yield first, until + p, p
    yield from joined_runs(words, known, scale)


def joined_runs(words: np.ndarray, known: np.ndarray, scale: int) -> Iterator[tuple[int, int, int]]:
    """Runs whose first period lies in one run of a much shorter period and whose second lies in the next."""
    start, end, period = known.T
    some = known[(period <= scale // 4) & (end - start >= scale)]
    some = some[np.lexsort((some[:, 0], some[:, 2]))]
    for (a, b, p), (c, d, q) in zip(some[:-1].tolist(), some[1:].tolist(), strict=True):
        if p != q or c > b or b + p > d:
            continue
        here, sought = words[b - 2 * p : b].tobytes(), words[b : b + p].tobytes()
        found = here.find(sought)
        while found % 8 and found >= 0:
            found = here.find(sought, found + 1)
        if found < 0:
            continue
        least = 2 * p - found // 8
        for long in range(least + -(-max(scale - least, 0) // p) * p, min(2 * scale, b - a + p, d - c + p), p):
            first, until = max(a, c - long), min(b, d - long)  # the two runs agree here
            if first < until:
                first -= agreement(words, first - 1, first + long - 1, -1) if first else 0
                until += agreement(words, until, until + long)
                if until - first >= long:
                    yield first, until + long, long


def find_runs(words: np.ndarray, ends: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Rows ``(text, start, length, period)`` of all runs in texts of hashed words, in that order.

    ``ends`` says where the texts lie in ``words``. Texts are searched together, with a
    word of its own after each.
    """
    sizes = np.diff(ends)
    texts = len(sizes)
    apart = (np.arange(texts, dtype=np.uint64) + np.uint64(1)) * BASE
    line = np.insert(words[ends[0] : ends[-1]], ends[1:] - ends[0], apart)
    place = np.arange(len(line))
    of = np.repeat(np.arange(texts), sizes + 1)
    found = set(short_runs(line, min(shortest, SHORTEST)))
    scale = SCANNED
    while True:
        enough = (sizes >= 2 * scale)[of]
        if not enough.any():
            break
        line, place, of = line[enough], place[enough], of[enough]
        known = np.array(sorted(found), np.int64).reshape(-1, 3)
        at = np.minimum(np.searchsorted(place, known[:, 0]), len(place) - 1)
        held = place[at] == known[:, 0]
        here = np.column_stack([at, at + known[:, 1] - known[:, 0], known[:, 2]])[held]
        for start, end, period in set(long_runs(line, here, scale)):
            if not has_shorter_period(line, start, end, period):
                begin = int(place[start])
                found.add((begin, begin + end - start, period))
        scale *= 2
    runs = np.array(sorted((s, p, e - s) for s, e, p in found if e - s >= shortest), np.int64).reshape(-1, 3)
    begins = np.cumsum(np.append(0, sizes + 1))
    text = np.searchsorted(begins, runs[:, 0], "right") - 1
    return np.column_stack([text, runs[:, 0] - begins[text], runs[:, 2], runs[:, 1]])


def collapse_runs(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``documents`` with ``n_words``, ``runs`` and ``collapsed_text``.

    Words lie between ASCII white space. A run is a longest stretch of words that repeats
    with its smallest period, at least twice and over at least ``shortest`` words; ``runs``
    lists start, length and period of each by start, then period. collapsed_text has one
    period of each run and all other words, joined by one space. A null text has no words;
    repeated rows are judged each; an empty table gives an empty result. A text is searched
    as a whole, however long, in time about proportional to its length.
    """

    def compute(batch: pa.RecordBatch) -> list[list]:
        texts = bytes_of(batch)
        words, _, ends = hashed_words(texts)
        found = find_runs(words, ends, shortest)
        steps = np.zeros(len(words) + 1, np.int64)
        text, start, length, period = found.T
        np.add.at(steps, ends[text] + start + period, 1)
        np.add.at(steps, ends[text] + start + length, -1)
        kept = np.cumsum(steps)[:-1] == 0
        runs: list[list[dict]] = [[] for _ in texts]
        for t, s, n, p in found.tolist():
            runs[t].append({"start": s, "length": n, "period": p})
        collapsed = []
        for k, (a, b) in enumerate(zip(ends.tolist(), ends.tolist()[1:], strict=False)):
            split = texts[k].split()
            collapsed.append(b" ".join(w for w, keep in zip(split, kept[a:b].tolist(), strict=True) if keep) if runs[k] else b" ".join(split))
        return [np.diff(ends), runs, [x.decode() for x in collapsed]]

    return add_columns(
        documents,
        {"n_words": "long", "runs": "array<struct<start:long,length:long,period:long>>", "collapsed_text": "string"},
        compute,
    )
