"""The corpus pipeline from end to end, and what the ready-made queries hold out."""

import tempfile
import zlib

from pyspark.sql import functions as F

import corpus_pipeline
from adstream.llm import queries
from tests.conftest import data_dir


def test_stages_drop_what_they_should(spark, make_docs, odd_rows):
    """Sample documents with odd rows and a planted copy; every stage keeps the columns, and the rest is packed whole."""
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").where("doc_id < 1500")
    copied = docs.where("length(text) > 2000 and lang = 'en'").orderBy("doc_id").limit(1)
    odd = make_docs([(10 ** 6 + n, text) for n, (_, text) in enumerate(odd_rows)]).select(*docs.columns)
    folder = tempfile.mkdtemp(prefix="pipeline-", dir="/tmp")
    docs.unionByName(copied.withColumn("doc_id", F.lit(10 ** 7).cast("long"))).unionByName(odd).write.parquet(
        f"{folder}/documents.parquet")
    spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").where("doc_id < 1500").write.parquet(f"{folder}/labels.parquet")
    rows, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, folder)
        assert rows.columns == docs.columns, name
        path = f"{folder}/{name}"
        rows.write.parquet(path)
        rows = spark.read.parquet(path)
        left.append({r.doc_id for r in rows.select("doc_id").collect()})
    assert left[0] >= left[1] >= left[2] and len(left[2]) > 500
    assert 10 ** 7 in left[1] and 10 ** 7 not in left[2]
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == left[2]
    whole = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens"))
    assert whole.where("n != tokens").isEmpty()


def test_held_out_documents(spark):
    folder = data_dir("sf0.001")
    for query, folds in ((queries.document_languages, 3), (queries.toxicity_scores, 3), (queries.text_likelihoods, 5)):
        found = query(spark, folder).select("doc_id", "held_out").collect()
        assert found and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == 1) for r in found)
