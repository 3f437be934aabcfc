"""Pieces, token counts and packing against the tokenizer libraries."""

import os
import random
import struct
import zlib

import pytest
import sentencepiece
from tokenizers import Tokenizer

from adstream.llm import packing, pieces, token_counts


def mixed_texts(n=400):
    chance = random.Random(3)
    bits = ["a", "b", " ", "  ", "the", "ing", "\n", "\t", "'s", "1", "é", "🎉", ".", "on", "<|endoftext|>", "aaaa"]
    return ["".join(chance.choices(bits, k=chance.randint(0, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def byte_bpe(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def test_token_counts_equal_the_library(spark, make_docs, odd_rows, byte_bpe):
    rows = odd_rows + list(enumerate(mixed_texts(), 100))
    library = Tokenizer.from_file(byte_bpe)
    found = token_counts.count_tokens(make_docs(rows), byte_bpe, limit=20).collect()
    expected = []
    for i, text in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        expected.append((i, len((text or "").encode()), n, n > 20))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_pieces_equal_the_library_and_decode(spark, make_docs, odd_rows, tokenizer_dir):
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = odd_rows + list(enumerate(mixed_texts(), 100))
    encoded = pieces.encode(make_docs(rows), model)
    found = encoded.collect()
    assert sorted(repr((r.doc_id, r.pieces)) for r in found) == sorted(repr((i, library.encode(t or ""))) for i, t in rows)
    assert all(r.restored and r.n_pieces == len(r.pieces) for r in found)
    decoded = pieces.decode(encoded, model).collect()
    assert sorted(map(repr, map(tuple, decoded))) == sorted(repr((i, t or "")) for i, t in rows)


def test_unigram_models_take_the_best_sum_of_scores(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        codec = pieces.PieceCodec(file.read())
    codec.merges = False

    def best(text):  # all segmentations, worst first in score order
        if not text:
            return 0.0
        return max(codec.scores[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in codec.scores)
    for word in ["▁theaed", "▁inging", "onthe", "▁a"]:
        path = codec.best_path(word)
        assert "".join(codec.pieces[i] for i in path) == word
        assert sum(codec.scores[codec.pieces[i]] for i in path) == pytest.approx(best(word))


def test_packing_keeps_every_id_once(spark, make_docs, odd_rows, byte_bpe):
    rows = [(n, t) for n, (_, t) in enumerate(odd_rows)] + list(enumerate(mixed_texts(), 100))
    found = packing.pack(make_docs(rows).coalesce(2), byte_bpe, size=64).collect()
    library, documents, sequences = Tokenizer.from_file(byte_bpe), {}, {}
    for r in found:
        assert r.length == len(r.ids) // 4
        documents.setdefault(r.doc_id, []).append((r.start, bytes(r.ids), r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        parts = sorted(documents[i])
        assert b"".join(p for _, p, _ in parts) == struct.pack(f"<{len(ids)}I", *ids)
        assert {n for *_, n in parts} == {len(ids)}
    short = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
        short += end < 64
    assert short <= 2  # the last sequence of each partition


def test_best_fill_is_the_closest_subset_sum():
    chance = random.Random(5)
    for _ in range(200):
        counts = {chance.randint(1, 30): chance.randint(1, 3) for _ in range(5)}
        room, sums = chance.randint(1, 60), {0}
        for length, times in counts.items():
            sums = {s + length * k for s in sums for k in range(times + 1)}
        taken = packing.best_fill(sorted(counts, reverse=True), counts, room)
        assert all(times <= counts[length] for length, times in taken.items())
        assert sum(length * times for length, times in taken.items()) == max(s for s in sums if s <= room)


def test_empty_tables(spark, make_docs, byte_bpe, tokenizer_dir):
    none = make_docs([])
    assert packing.pack(none, byte_bpe).count() == 0
    assert token_counts.count_tokens(none, byte_bpe).count() == 0
    assert pieces.encode(none, os.path.join(tokenizer_dir, "piece_bpe_32k.model")).count() == 0


def test_checksums_of_packed_ids(spark, make_docs, byte_bpe):
    piece, = packing.pack(make_docs([(1, "a b")]), byte_bpe).selectExpr("ids", "crc32(ids) AS sum").collect()
    assert piece["sum"] == zlib.crc32(bytes(piece["ids"]))
