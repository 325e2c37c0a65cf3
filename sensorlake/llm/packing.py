"""Packing of tokenized documents into training sequences by concatenating and cutting.

All documents form one long stream of token ids, cut every ``length`` ids. The
first pass tokenizes and writes each partition's ids with running offsets; the
totals of the partitions, summed up, then place each partition in the stream, and
the second pass cuts its documents at the global boundaries. Nothing is shuffled,
and a sequence may take pieces from two partitions.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.rows import ranges, slices
from sensorlake.sources.tables import read_table
from sensorlake.workspace import saved

TOKEN_ROWS = "part int, doc_id long, first long, doc_tokens long, ids binary"
PIECE_ROWS = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
END_OF_WORD = "</w>"


class ChunkEncoder:
    """Token ids of texts, encoded by white-space separated chunk and remembered.

    Only for tokenizers that fold case, drop white space and never join text across
    it. The memory is bounded by ``most`` chunks.
    """

    def __init__(self, tokenizer: str, most: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer, self.most, self.known = Tokenizer.from_str(tokenizer), most, {}
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(END_OF_WORD)]] = True

    def _learn(self, chunks: list[str], joined: bool) -> None:
        """Remember the ids of ``chunks``; words of letters alone may be encoded many at a time."""
        texts = [" ".join(chunks[i : i + 1000]) for i in range(0, len(chunks), 1000)] if joined else chunks
        found = [np.array(x.ids, self.dtype) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if joined and chunks:
            ids = np.concatenate(found)
            cuts = (np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize
            if len(cuts) != len(chunks):  # a tokenizer that doesn't mark the ends of words
                return self._learn(chunks, False)
            raw = ids.tobytes()
            self.known.update(zip(chunks, (raw[a:b] for a, b in zip([0, *cuts[:-1]], cuts, strict=True)), strict=True))
        else:
            self.known.update(zip(chunks, (x.tobytes() for x in found), strict=True))
        return None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and the number of ids of each text."""
        lists = pc.ascii_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        chunks = coded.dictionary
        # Case and a final comma or full stop make no new word: fold them before looking up.
        folds = pc.invert(pc.match_substring_regex(chunks, r"\p{M}|<\|"))
        chunks = pc.if_else(folds, pc.ascii_lower(chunks), chunks)
        marked = pc.match_substring_regex(chunks, r"\p{L}[.,]$")
        full_stop = pc.ends_with(chunks, ".").to_numpy(zero_copy_only=False)
        stems = pc.if_else(marked, pc.utf8_slice_codeunits(chunks, 0, -1), chunks).dictionary_encode()
        words = pa.concat_arrays([stems.dictionary, pa.array([",", "."], stems.dictionary.type)])
        if len(self.known) > self.most:
            self.known.clear()
        names = words.to_numpy(zero_copy_only=False).tolist()
        new = pa.array([w for w in names if w not in self.known], words.type)
        letters = pc.match_substring_regex(new, r"^\p{L}+$")
        self._learn(new.filter(letters).to_numpy(zero_copy_only=False).tolist(), True)
        self._learn(new.filter(pc.invert(letters)).to_numpy(zero_copy_only=False).tolist(), False)

        held = list(map(self.known.__getitem__, names))
        flat = np.frombuffer(b"".join(held), self.dtype)
        sizes = np.fromiter(map(len, held), np.int64, len(held)) // self.dtype.itemsize
        starts = np.cumsum(sizes) - sizes
        which = coded.indices.to_numpy()
        marked = marked.to_numpy(zero_copy_only=False)[which]
        at = np.arange(len(which)) + np.cumsum(marked) - marked  # where each chunk begins, counted in words
        sequence = np.empty(len(which) + int(marked.sum()), np.int64)
        sequence[at] = stems.indices.to_numpy()[which]
        sequence[at[marked] + 1] = len(names) - 2 + full_stop[which[marked]]
        ids = flat[ranges(starts[sequence], sizes[sequence])]
        ends = np.concatenate([[0], np.cumsum(sizes[sequence])])
        firsts = np.append(at, len(sequence))[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        return ids, np.diff(ends[firsts])


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> ChunkEncoder:
    """One encoder for all tasks of a Python worker."""
    return ChunkEncoder(tokenizer)


def token_rows(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """A row per document: its ids and end id, and how many ids its partition has before it."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)  # one vocabulary file

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, encoding = TaskContext.get().partitionId(), 0, encoder(shared.value)
        for batch in slices(batches, 8_000_000):
            ids, sizes = encoding.encode(pc.fill_null(batch.column("text"), ""))
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            sizes += 1
            ends = np.cumsum(sizes)
            cuts = pa.array(np.append(0, ends) * ids.itemsize, pa.int64())
            held = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, cuts.buffers()[1], pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(sizes), part, np.int32)), batch.column("doc_id").cast(pa.int64()),
                 pa.array(first + ends - sizes), pa.array(sizes), held.cast(pa.binary())],
                names=["part", "doc_id", "first", "doc_tokens", "ids"],
            )
            first += int(sizes.sum())

    return documents.select("doc_id", "text").mapInArrow(tokenize, TOKEN_ROWS)


def pack(documents: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """The pieces of documents that fill sequences of ``length`` ids.

    ``tokenizer`` is the JSON text of a tokenizer that ignores white space. Each
    document's ids are followed by ``end_id``; a null or empty text is that id
    alone, and repeated rows are packed each. A piece has the document's ids before
    it (``start``), its ``length``, sequence and ``offset`` there, and its ``ids`` as
    little-endian unsigned 32-bit numbers. Every sequence is full but the last. An
    empty table gives no pieces.
    """
    tokens = saved(token_rows(documents, tokenizer, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("n")).orderBy("part").collect()
    ends = np.cumsum([r.n for r in totals])  # one number for each partition
    bases = {r.part: int(end) - r.n for r, end in zip(totals, ends, strict=True)}
    written = encoder(tokenizer).dtype

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2_000_000):
            part, doc, first, size, ids = (batch.column(k) for k in range(5))
            size = size.to_numpy()
            begin = first.to_numpy() + np.fromiter(map(bases.get, part.to_pylist()), np.int64, len(size))
            pieces = (begin + size - 1) // length - begin // length + 1
            row = np.repeat(np.arange(len(size)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = begin[row] // length + nth
            start = np.maximum(sequence * length - begin[row], 0)
            stop = np.minimum((sequence + 1) * length - begin[row], size[row])
            held = [np.frombuffer(x, written).astype("<u4") for x in ids.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [doc.take(pa.array(row)), pa.array(start), pa.array(stop - start), pa.array(size[row]),
                 pa.array(sequence), pa.array(begin[row] + start - sequence * length),
                 pa.array([held[r][a:b].tobytes() for r, a, b in zip(row, start, stop, strict=True)], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return tokens.mapInArrow(cut, PIECE_ROWS)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 ids: where each piece lies and a checksum of its ids.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to the environment's TOKENIZER_DIR.
    """
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(read_table(spark, folder, "documents"), path.read_text())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
