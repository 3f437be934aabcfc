"""Token counts of a byte-level BPE vocabulary, without building the tokens.

Words that were not seen before are held together as one ragged array of
symbols.  In each round every word looks up its lowest-ranked pair and merges
all its occurrences at once; words without a pair drop out, and the symbols
that survive are counted.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstream.llm.memo import WORD_START, Memo, slices
from adstream.llm.texts import map_batches

# The split of byte-level BPE files that set use_regex.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NONE = np.iinfo(np.int32).max


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies:
    itself if printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


def is_plain_byte_bpe(file: dict) -> bool:
    """Whether a tokenizers file has no more than byte-level BPE merges and added tokens."""
    model, split = file["model"], file["pre_tokenizer"] or {}
    return (model["type"] == "BPE" and not model.get("ignore_merges") and file["normalizer"] is None
            and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
            and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in file["added_tokens"]))


class PairMerger:
    """Counts symbols left after all merges of a vocabulary."""

    def __init__(self, vocabulary_json: str):
        file = json.loads(vocabulary_json)
        if not is_plain_byte_bpe(file):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        model, ids = file["model"], file["model"]["vocab"]
        self.size = len(ids)
        self.of_byte = np.array([ids[c] for _, c in sorted(byte_characters().items())], np.int64)
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        added = sorted((t["content"] for t in file["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.memo = Memo(self.count_words)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, ``NONE`` for those that never merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NONE)

    def count_symbols(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Tokens of each (non-empty) pre-token."""
        counts = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        symbols = self.of_byte[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        owner = np.repeat(np.arange(len(counts)), counts)
        ranks = np.full(len(symbols), NONE, np.int32)  # of each symbol with the next one
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inside] = self.rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(owner)])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            going = lowest != NONE
            symbols, owner, ranks, lowest = symbols[going], owner[going], ranks[going], lowest[going]
            at = np.flatnonzero(ranks == lowest)
            if not len(at):
                break
            # of a run of equal symbols, every second pair merges
            run = np.flatnonzero(np.r_[True, np.diff(at) != 1])
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            counts -= np.bincount(owner[at], minlength=len(counts))
            symbols[at] = self.merged[ranks[at]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            at -= np.arange(len(at))  # where the merged symbols lie once the others are gone
            symbols, owner, ranks = symbols[kept], owner[kept], ranks[kept]
            for left in (at, at[at > 0] - 1):
                last = (left + 1 >= len(owner)) | (owner[np.minimum(left + 1, len(owner) - 1)] != owner[left])
                ranks[left[last]] = NONE
                left = left[~last]
                ranks[left] = self.rank(symbols[left], symbols[left + 1])
        return counts

    def count_words(self, words: list[str]) -> list[int]:
        found = [PRE_TOKENS.findall(w) for w in words]
        counts = self.count_symbols([p.encode() for pre_tokens in found for p in pre_tokens])
        ends = np.cumsum([0] + [len(p) for p in found])
        return np.diff(np.r_[0, np.cumsum(counts)][ends]).tolist()

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; added tokens inside it count as one each."""
        totals = []
        for some in slices(texts):
            special = [len(self.added.findall(t)) if self.added else 0 for t in some]
            parts = [self.added.split(t) if n else [t] for t, n in zip(some, special)]
            words = [[w for part in p for w in WORD_START.split(part)] for p in parts]
            totals += [n + sum(counts) for n, counts in zip(special, self.memo.results(words))]
        return totals


@lru_cache(maxsize=1)
def pair_merger(vocabulary_json: str) -> PairMerger:
    """One per Python process, so that its memo lasts over tasks."""
    return PairMerger(vocabulary_json)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row's whole text.

    A null text counts as empty, and an empty text has no tokens.  Repeated
    rows are counted each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def of(batch: pa.RecordBatch) -> dict:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        counts = np.array(pair_merger(vocabulary.value).count(texts), np.int64)
        return {"doc_id": batch.column(0), "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": counts, "over_limit": counts > limit}
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), of,
                       "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
