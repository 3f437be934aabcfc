"""Encoding and decoding with SentencePiece models.

All pieces of a model form one Aho-Corasick automaton.  It reads a word once;
at each character its output links name every piece that ends there, and each
of them relaxes the best score of the text up to that point (Viterbi).

A unigram model wants the best sum of piece scores.  A BPE model wants the
result of its merges: a piece may then follow another only if merging the two
together gives the same two pieces back.  Exactly one sequence satisfies that,
so the same pass finds it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstream.llm.memo import Memo, slices
from adstream.llm.texts import map_batches

SPACE = "▁"
WORD_START = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")
BPE = 2
# Pairs of pieces remembered as compatible or not.
PAIRS = 500_000


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of a protocol buffer message's fields."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value
    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, message[at:at + size]
            at += size


def model_type(model: bytes) -> int:
    """1 for unigram (the default), 2 for BPE."""
    trainer = next((value for number, value in _fields(model) if number == 2), b"")
    return next((value for number, value in _fields(trainer) if number == 3), 1)


class PieceCodec:
    """Text to piece ids and back."""

    def __init__(self, model: bytes):
        self.library = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.merges = model_type(model) == BPE
        ids = range(p.get_piece_size())
        self.bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if any(map(p.is_byte, ids)) else None
        plain = [i for i in ids if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))]
        self.pieces = {i: p.id_to_piece(i) for i in plain}
        self.scores = {piece: p.get_score(i) for i, piece in self.pieces.items()}
        self.characters = {c for piece in self.scores for c in piece}
        if not self.characters <= self.scores.keys():
            raise ValueError("every character of a piece must be a piece itself")
        self.automaton = ahocorasick.Automaton()
        for i, piece in self.pieces.items():
            self.automaton.add_word(piece, (len(piece), i, self.scores[piece]))
        self.automaton.make_automaton()
        self.split_words = not any(SPACE in piece.lstrip(SPACE) for piece in self.scores)
        self.raw = [self._bytes_of(i) for i in ids]
        self.starts_with_space = p.normalize("a").startswith(SPACE)
        self.pairs: dict[int, bool] = {}
        self.memo = Memo(lambda words: map(self.encode_word, words))

    def _bytes_of(self, i: int) -> bytes:
        if self.library.is_byte(i):
            return bytes([int(self.library.id_to_piece(i)[3:5], 16)])
        return self.pieces.get(i, " ⁇ " if self.library.is_unknown(i) else "").replace(SPACE, " ").encode()

    def merge(self, text: str) -> list[str]:
        """Merge neighbours, best score first, the leftmost of equals."""
        parts = list(text)
        while True:
            joined = [(-self.scores[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:]))
                      if a + b in self.scores]
            if not joined:
                return parts
            at = min(joined)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, left: int, right: int) -> bool:
        key = left * len(self.raw) + right
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= PAIRS:
                self.pairs.clear()
            a, b = self.pieces[left], self.pieces[right]
            known = self.pairs[key] = self.merge(a + b) == [a, b]
        return known

    def best_path(self, text: str) -> list[int]:
        """Ids of a text made of known characters."""
        best = [0.0] + [-np.inf] * len(text)
        starts, pieces = [0] * (len(text) + 1), [-1] * (len(text) + 1)  # of the last piece up to each place
        for end, (length, piece, score) in self.automaton.iter(text):
            end += 1
            start = end - length
            if self.merges:
                better = pieces[end] < 0 and (not start or self.may_follow(pieces[start], piece))
            else:
                better = best[start] + score > best[end]
            if better:
                best[end], starts[end], pieces[end] = best[start] + score, start, piece
        ids, at = [], len(text)
        while at:
            ids.append(pieces[at])
            at = starts[at]
        return ids[::-1]

    def encode_word(self, word: str) -> bytes:
        """Ids as 32-bit numbers; characters outside the model become byte pieces or one unknown id."""
        ids = []
        for known, run in groupby(word, self.characters.__contains__):
            run = "".join(run)
            ids += (self.best_path(run) if known else [self.bytes[b] for b in run.encode()] if self.bytes
                    else [self.library.unk_id()])
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        found = []
        for some in slices(texts):
            normal = [self.library.normalize(t) if t else "" for t in some]
            words = [WORD_START.split(t) if self.split_words else [t] for t in normal]
            found += [np.frombuffer(b"".join(ids), np.int32) for ids in self.memo.results(words)]
        return found

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.starts_with_space and text.startswith(" ") else text


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """One per Python process, so that its memo lasts over tasks."""
    return PieceCodec(model)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_pieces, pieces, restored) of every row's whole text.

    ``restored`` tells whether decoding the pieces gives the text back; models
    that normalise texts lose some on purpose.  Null and empty texts have no
    pieces.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def of(batch: pa.RecordBatch) -> dict:
        own, texts = codec(model.value), [t or "" for t in batch.column(1).to_pylist()]
        found = own.encode(texts)
        ends = np.cumsum([0] + [len(ids) for ids in found])
        return {"doc_id": batch.column(0), "n_pieces": np.diff(ends).astype(np.int32),
                "pieces": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(found)),
                "restored": [own.decode(ids) == t for ids, t in zip(found, texts)]}
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), of,
                       "doc_id long, n_pieces int, pieces array<int>, restored boolean")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) from (doc_id, pieces); null pieces give a null text."""
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def of(batch: pa.RecordBatch) -> dict:
        texts = [None if ids is None else codec(model.value).decode(np.array(ids, np.int32))
                 for ids in batch.column(1).to_pylist()]
        return {"doc_id": batch.column(0), "text": pa.array(texts, pa.string())}
    return map_batches(encoded.select(F.col("doc_id").cast("long"), "pieces"), of, "doc_id long, text string")
