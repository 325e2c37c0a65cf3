"""Helpers for Arrow work inside tasks: small slices of rows, words and their hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

#: Bytes of a text to those of its words: A-Z in lower case, what is no letter, digit or non-ASCII byte as a space.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def slices(batches: Iterable[pa.RecordBatch], most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most_bytes``, one row at least.

    What a task holds at once then does not follow the size of Spark's batches.
    """
    for batch in batches:
        rows = max(1, int(batch.num_rows * most_bytes / max(batch.nbytes, 1)))
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a slice; a null text is an empty one."""
    return [x or "" for x in batch.column(column).to_pylist()]


def bytes_of(batch: pa.RecordBatch | pa.Table, column: str = "text") -> list[bytes]:
    """The texts of a slice as UTF-8; a null text is an empty one."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def plain_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(WORD_BYTES).split()


def word_ids(texts: list[bytes], vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``vocabulary`` of all plain words of the texts, -1 for others, and each text's first and last + 1.

    A text may have an empty word, -1, at its start and at its end.
    """
    spaced = pa.array([x.translate(WORD_BYTES) for x in texts], pa.binary()).cast(pa.string())
    lists = pc.ascii_split_whitespace(spaced)
    found = pc.fill_null(pc.index_in(lists.flatten(), vocabulary), -1)
    return found.to_numpy().astype(np.int64), lists.offsets.to_numpy()


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a number of words."""

    def __init__(self, most: int = 300_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
_random = np.random.default_rng(7919)
BYTE_CODES = _random.integers(1, 1 << 63, 256, np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
PIECE = 1 << 17  # bytes hashed at a time


@lru_cache(maxsize=2)
def powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, base, np.uint64))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words between ASCII white space: 64-bit hashes, last two bytes, and where each text's words start and end.

    A word's hash is a polynomial in its bytes, taken from running sums over the
    joined texts, so the cost does not depend on the number of different words.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    hashes, tails, starts = [], [], []
    at = 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while not BLANK[data[end - 1]]:  # a word that the cut would split goes to this piece
            blank = np.flatnonzero(BLANK[data[end : end + PIECE]])
            end = end + int(blank[0]) + 1 if len(blank) else end + PIECE
        piece = data[at:end]
        n = 1 << (len(piece) - 1).bit_length()
        word = np.concatenate([[False], ~BLANK[piece]])
        first = np.flatnonzero(word[1:] & ~word[:-1])
        last = np.flatnonzero(word[:-1] & ~word[1:])  # the blank after the word
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(BYTE_CODES[piece] * powers(int(BASE), n)[: len(piece)], out=sums[1:])
        value = (sums[last] - sums[first]) * powers(int(INVERSE), n)[first]
        value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        hashes.append(value ^ (value >> np.uint64(32)))
        before = np.where(last - first > 1, piece[np.maximum(last - 2, 0)], 0).astype(np.uint16)
        tails.append(piece[last - 1] | before << np.uint16(8))
        starts.append(first + at)
        at = end
    if not texts:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint16), np.zeros(1, np.int64)
    limits = np.cumsum([0, *(len(x) + 1 for x in texts)])
    ends = np.searchsorted(np.concatenate(starts), limits)
    return np.concatenate(hashes), np.concatenate(tails), ends


def byte_planes(values: np.ndarray) -> bytes:
    """Sorted numbers as differences, all first bytes before all second ones, which compresses well."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_byte_planes(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(dtype).ravel(), dtype=dtype)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` word hashes; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += words[k : k + n]
        out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + length)``, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def add_columns(
    rows: DataFrame,
    added: dict[str, str],
    compute: Callable[[pa.RecordBatch], list[list]],
    most_bytes: int = 4_000_000,
) -> DataFrame:
    """``rows`` with columns that ``compute`` makes, a slice at a time, in the order and types of ``added``.

    All columns are kept, whatever their names; those named as an added one are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    kept = rows.drop(*added)
    types = [to_arrow_type(f.dataType) for f in StructType.fromDDL(", ".join(f"{k} {v}" for k, v in added.items()))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes):
            new = [pa.array(x, t) for x, t in zip(compute(batch), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *added])

    ddl = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
    return kept.mapInArrow(run, ", ".join([*ddl, *(f"{k} {v}" for k, v in added.items())]))


def word_counts(texts: list[bytes]) -> np.ndarray:
    """How many words between ASCII white space each text has."""
    if not texts:
        return np.zeros(0, np.int64)
    blank = BLANK[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    starts = ~blank
    starts[1:] &= blank[:-1]
    firsts = np.cumsum([0, *(len(x) + 1 for x in texts[:-1])])
    return np.add.reduceat(starts, firsts, dtype=np.int64)
