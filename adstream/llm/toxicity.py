"""Toxicity learned from confirmed toxic examples and unlabelled text.

Nobody has to confirm that a text is harmless.  The classifier sees toxic
examples, a sample of all texts, and the share of toxic texts among them (the
class prior).  Losses on harmless texts are estimated as those on all texts
minus the toxic share's; where that estimate falls below zero, which means the
model fits the sample by heart, the step is taken back (non-negative
positive-unlabelled learning).

A text is described by which of a few hundred words and word parts it holds:
those that are significantly more frequent in the toxic examples.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstream.llm.memo import Memo, slices
from adstream.llm.texts import map_batches

BUCKETS = 1 << 18
PART = 5
# Standard errors by which a word part must be more frequent in toxic examples, and how many are used.
SIGNIFICANT, FEATURES = 5.0, 512


def word_parts(word: str) -> set[int]:
    """Buckets of a word and of its parts of five characters, its ends marked."""
    marked = f"^{word}$"
    parts = {marked} | {marked[at:at + PART] for at in range(len(marked) - PART + 1)}
    return {zlib.crc32(p.encode()) % BUCKETS for p in parts}


def text_parts(text: str) -> np.ndarray:
    found = set().union(*map(word_parts, set(text.lower().split())))
    return np.fromiter(found, np.int32, len(found))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """``weights`` by bucket; a model without any scores every text 0."""
    weights: dict[int, float]
    bias: float

    def of_words(self, words: list[str]) -> list[tuple[int, ...]]:
        return [tuple(word_parts(w) & self.weights.keys()) for w in words]

    def scores(self, texts: list[str], memo: Memo) -> list[float]:
        found = []
        for some in slices(texts):
            for parts in memo.results([list(set(t.lower().split())) for t in some]):
                found.append(self.bias + sum(self.weights[p] for p in set().union(*filter(None, parts))))
        return sigmoid(np.array(found)).tolist() if self.weights else [0.0] * len(texts)


def select(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Buckets that are significantly more frequent in toxic texts, at most ``FEATURES``."""
    p, u = (np.bincount(np.concatenate(x), minlength=BUCKETS) / len(x) for x in (toxic, unlabelled))
    both = (p * len(toxic) + u * len(unlabelled)) / (len(toxic) + len(unlabelled))
    error = np.sqrt(both * (1 - both) * (1 / len(toxic) + 1 / len(unlabelled)))
    z = np.divide(p - u, error, out=np.zeros(BUCKETS), where=error > 0)
    best = np.argsort(-z, kind="stable")[:FEATURES]
    return best[z[best] > SIGNIFICANT]


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
          steps: int = 400, rate: float = 0.1) -> ToxicityModel:
    """Minimise the non-negative risk with the sigmoid loss, by Adam over all examples."""
    if not toxic or not unlabelled or not len(chosen := select(toxic, unlabelled)):
        return ToxicityModel({}, 0.0)

    def table(texts: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.append(np.isin(chosen, t), True) for t in texts]).astype(np.float32)
    p, u = table(toxic), table(unlabelled)
    w = np.zeros(len(chosen) + 1, np.float32)
    w[-1] = -2
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for k in range(1, steps + 1):
        sp, su = sigmoid(p @ w), sigmoid(u @ w)
        toxic_slope = prior * (sp * (1 - sp)) @ p / len(p)
        harmless_slope = (su * (1 - su)) @ u / len(u) - toxic_slope
        overfitted = su.mean() < prior * sp.mean()
        slope = -harmless_slope if overfitted else harmless_slope - toxic_slope
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= rate * (1 - k / (steps + 1)) * (mean / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-8)
    return ToxicityModel(dict(zip(chosen.tolist(), w[:-1].tolist())), float(w[-1]))


def fit(docs: DataFrame, labels: DataFrame, max_toxic: int = 2000, max_unlabelled: int = 4000) -> ToxicityModel:
    """Train on at most ``max_toxic`` labelled toxic documents and
    ``max_unlabelled`` of all documents, those with the smallest hash of their
    doc_id.  Labels of harmless documents only count for the class prior."""
    marks = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = marks.agg(F.avg("toxic")).first()[0] or 0.0

    def parts(ids: DataFrame, most: int) -> list[np.ndarray]:
        chosen = ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).distinct()
        texts = docs.where("text is not null").join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
        rows = map_batches(texts, lambda batch: {"parts": [text_parts(t).tobytes() for t in batch.column(0).to_pylist()]},
                           "parts binary").collect()
        return [np.frombuffer(r.parts, np.int32) for r in rows]
    return train(parts(marks.where("toxic = 1"), max_toxic), parts(docs, max_unlabelled), prior)


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted) of every row, from its whole text alone.

    Null and empty texts score as texts without any telling word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        memo = Memo(shared.value.of_words)
        for batch in batches:
            scores = shared.value.scores([t or "" for t in batch.column(1).to_pylist()], memo)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "score": pa.array(scores, pa.float64()),
                "predicted": pa.array([int(s >= threshold) for s in scores], pa.int32())})
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, predicted int")
