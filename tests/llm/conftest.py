"""Small made-up documents with odd rows, shared by the tests of the text jobs."""

import os

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, "
          "score double, fingerprint string, row int, range int, words string, measures int, prediction double")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text[, lang]) rows, with extra columns whose names the jobs use themselves."""
    def make(rows):
        return spark.createDataFrame(
            [(r[0], r[1], r[2] if len(r) > 2 else None, None, None, 0.5, "x", 1, 2, "y", 3, 4.0) for r in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, repeated, very long and non-Latin texts; a null and a repeated doc_id."""
    return [(1, None), (2, ""), (3, " \t\n "), (4, "same words here"), (4, "same words here"), (None, "no id at all"),
            (5, "naïve façade 日本語 🎉"), (6, "x" * 50_000), (7, "long text " * 20_000), (8, "<|endoftext|> in a text")]


@pytest.fixture(scope="session")
def labels(spark):
    def make(rows):
        return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
