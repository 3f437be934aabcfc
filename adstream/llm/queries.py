"""Each text job applied to whole tables: ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstream.llm import (class_model, language, licenses, near_duplicates, packing, pieces, quality,
                          sharding, sketches, token_counts, toxicity)
from adstream.llm.texts import documents
from adstream.session import run_folder


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to its text."""
    return pieces.encode(documents(spark, tables_dir), _tokenizer("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; a third of the documents is never learned from."""
    docs = documents(spark, tables_dir)
    held_out = language.fold(F.col("doc_id"), 3) == 1
    found = language.predict(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability; a fifth of the documents is never learned from."""
    docs = documents(spark, tables_dir)
    held_out = language.fold(F.col("doc_id"), 5) == 1
    found = class_model.score_documents(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                        "score", "perplexity")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = documents(spark, tables_dir)
    return licenses.scan(docs, licenses.fit(docs))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens, with a checksum of their ids."""
    packed = packing.pack(documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"), size=1024)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited text's and the next document's."""
    return sketches.compare_with_edited(documents(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality.judge(docs, labels).drop("n_lines", "n_exclamations")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the documents is never learned from."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = language.fold(F.col("doc_id"), 3) == 1
    found = toxicity.score(docs, toxicity.fit(docs.where(~held_out), labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates.near_duplicate_groups(documents(spark, tables_dir))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    placed = sharding.shard(documents(spark, tables_dir), shards=40, map_folder=run_folder(spark, "shard_map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
