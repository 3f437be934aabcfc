"""Packing tokenized documents into training sequences of a fixed length.

Stretches of a document that fill a sequence on their own are cut off first.
What is left of the documents waits in a pool, and sequences are filled from
it by minimum bin slack: the longest waiting piece comes first, then a
subset-sum search over the multiset of waiting lengths (a bitset of reachable
sums, with the number of pieces of each length traced back from it) finds the
pieces that fill the remaining room best.  Room that no choice of whole pieces
fills is given to the start of another piece, so only the last sequence of a
partition can end early.

Each partition is packed on its own while it is read.  Nothing is shuffled,
the pool stays small, and a task that is run again gives the same sequences.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adstream.llm.memo import WORD_START, Memo, slices
from adstream.llm.token_counts import PRE_TOKENS, byte_characters, is_plain_byte_bpe

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
ID_BYTES = 4
# Waiting pieces at which packing starts, and at which it waits for more.
FULL_POOL, LOW_POOL = 2048, 1024
# Pieces returned at once.
BATCH = 4096


class Encoder:
    """Token ids of texts, as the tokenizers library gives them, as little-endian 32-bit numbers.

    Plain byte-level BPE files, whose ids follow the order of their merges,
    are read by tiktoken, which gives the same ids for a quarter of the time.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
        file = json.loads(tokenizer_json)
        added = {t["content"]: t["id"] for t in file["added_tokens"]}
        if is_plain_byte_bpe(file) and not any(" " in t for t in added):
            byte_of, ids = {c: b for b, c in byte_characters().items()}, file["model"]["vocab"]
            merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in file["model"]["merges"]]
            if merged == sorted(merged):
                ranks = {bytes(byte_of[c] for c in token): i for token, i in ids.items() if token not in added}
                self.words = tiktoken.Encoding("bytes", pat_str=PRE_TOKENS.pattern, mergeable_ranks=ranks,
                                               special_tokens=added)
                self.memo = Memo(self.encode_words)
                return
        self.words, self.tokenizer = None, Tokenizer.from_str(tokenizer_json)

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        return (array("I", self.words.encode(w, allowed_special="all")).tobytes() for w in words)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for some in slices(texts):
            if self.words:
                yield from map(b"".join, self.memo.results([WORD_START.split(t) for t in some]))
            else:
                for found in self.tokenizer.encode_batch(some, add_special_tokens=False):
                    yield array("I", found.ids).tobytes()


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """One per Python process, so that its memo lasts over tasks."""
    return Encoder(tokenizer_json)


def best_fill(lengths: list[int], counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length together come closest to ``room``."""
    reachable, within = [1], (1 << (room + 1)) - 1  # bit n: some choice adds up to n
    for length in lengths:
        sums = reachable[-1]
        for _ in range(min(counts[length], room // length)):
            sums |= sums << length & within
        reachable.append(sums)
        if sums >> room & 1:
            break
    total, taken = reachable[-1].bit_length() - 1, {}
    for at in range(len(reachable) - 2, -1, -1):
        while not reachable[at] >> total & 1:
            total -= lengths[at]
            taken[lengths[at]] = taken.get(lengths[at], 0) + 1
    return taken


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:at * ID_BYTES]),
                self._replace(start=self.start + at, ids=self.ids[at * ID_BYTES:]))


class Packer:
    """Turns documents into sequences, each a list of pieces."""

    def __init__(self, size: int):
        self.size, self.waiting, self.count = size, {}, 0

    def wait(self, piece: Piece) -> None:
        self.waiting.setdefault(piece.length, []).append(piece)
        self.count += 1

    def take(self, length: int) -> Piece:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        self.count -= 1
        return piece

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while piece.length >= self.size:
            whole, piece = piece.cut(self.size)
            yield [whole]
        if piece.length:
            self.wait(piece)
        if self.count >= FULL_POOL:
            yield from self.fill(LOW_POOL)

    def fill(self, until: int = 0) -> Iterator[list[Piece]]:
        """Fill sequences until ``until`` pieces wait."""
        while self.count > until:
            sequence = [self.take(max(self.waiting))]
            room = self.size - sequence[0].length
            lengths = sorted((n for n in self.waiting if n <= room), reverse=True)
            for length, times in best_fill(lengths, {n: len(self.waiting[n]) for n in lengths}, room).items():
                sequence += [self.take(length) for _ in range(times)]
                room -= length * times
            if room and self.waiting:  # all that still wait are longer than the room
                start, rest = self.take(min(self.waiting)).cut(room)
                sequence.append(start)
                self.wait(rest)
            yield sequence


def _rows(sequences: Iterable[list[Piece]], first_id: int) -> Iterator[pa.RecordBatch]:
    rows = []

    def batch() -> pa.RecordBatch:
        doc_id, start, length, ids, doc_tokens, sequence_id, offset = zip(*rows)
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(doc_id, pa.int64()), "start": start, "length": length, "ids": ids,
            "doc_tokens": doc_tokens, "sequence_id": sequence_id, "offset": offset})
    for n, sequence in enumerate(sequences, first_id):
        offset = 0
        for piece in sequence:
            rows.append((piece.doc_id, piece.start, piece.length, piece.ids, piece.doc_tokens, n, offset))
            offset += piece.length
        if len(rows) >= BATCH:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


def pack(docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``size`` tokens.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers,
    ``start`` how many of its document's ids come before it, ``offset`` where
    it begins in its sequence.  Every document ends with ``end_id``, which is
    all there is of a null or empty text.  Repeated rows, and rows without a
    doc_id, are packed like any other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sequences() -> Iterator[list[Piece]]:
            packer = Packer(size)
            for batch in batches:
                texts = [t or "" for t in batch.column(1).to_pylist()]
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer.value).encode(texts)):
                    yield from packer.add(Piece(doc_id, 0, ids + end, len(ids) // ID_BYTES + 1))
            yield from packer.fill()
        # as many sequence ids for each partition as monotonically_increasing_id gives
        return _rows(sequences(), TaskContext.get().partitionId() << 33)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
