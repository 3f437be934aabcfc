"""From raw documents to training sequences.

Low-quality documents go first, then those in no recognised language, then all
but one of each group of near duplicates; the rest is packed into sequences.

Each stage is ``function(spark, docs, tables_dir)`` and returns a DataFrame;
all but the last return the columns of ``docs``.  ``run`` writes every stage's
result as Parquet to the session's shared folder and reads it again for the
next one, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adstream.llm import language, near_duplicates, packing, quality
from adstream.llm.texts import documents
from adstream.session import run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, whose cutoffs the table ``labels`` teaches."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language is recognised with confidence."""
    return language.keep_recognised(docs, language.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group whose fingerprints differ in few bits."""
    return near_duplicates.keep_one_of_each_group(docs, shingle_words=3, max_bits=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), size=1024)


STAGES = [
    ("quality", drop_low_quality),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder, docs = run_folder(spark, "corpus_pipeline"), documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
