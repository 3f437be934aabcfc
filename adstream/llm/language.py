"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its subwords: all runs of two to
four bytes of the lower-case text, hashed into a fixed number of buckets.  A
linear softmax over that average gives the language.  Embeddings and softmax
are trained together by stochastic gradient descent on a bounded number of
documents per language.  Part of them is held back to calibrate the
probabilities (one temperature).

Texts in a language that was not learned should be rejected.  Models that learn
all but some of the languages show how confident a prediction for such a text
can be.  The confidence asked for rejects all of these texts, or as many as it
can while losing at most a stated share of the held-back documents that are
recognised correctly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstream.llm.texts import chosen_ids, map_batches

UNKNOWN = "und"
BUCKETS = 1 << 15
LENGTHS = (2, 3, 4)
# Subwords drawn from all over a training text; predictions use every subword.
DRAWN = 512
# Bytes whose subwords are held in memory at once.
CHUNK = 1 << 20
# Parts of the languages that are left out in turn; up to so many languages are left out one by one.
LEFT_OUT = 5
LETTER = regex.compile(r"\p{L}")


def subwords(text: str) -> np.ndarray:
    """Bucket of every run of 2, 3 and 4 bytes of the lower-case text."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    found = []
    for n in LENGTHS:
        hashed = np.full(max(0, len(data) - n + 1), n, np.uint32)
        for at in range(n):
            hashed = (hashed ^ data[at:at + len(hashed)]) * np.uint32(16777619)
        found.append((hashed ^ (hashed >> np.uint32(15))) % np.uint32(BUCKETS))
    return np.concatenate(found)


@dataclass
class LanguageModel:
    """``weights`` are the embeddings times the softmax: one row per bucket."""
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    min_confidence: float = 0.0

    def probabilities(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for at in range(0, len(text), CHUNK):
            found = subwords(text[at:at + CHUNK])
            total += self.weights[found].sum(axis=0, dtype=np.float64)
            count += len(found)
        return softmax((total / count + self.bias) / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        if text is None or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        p = self.probabilities(text)
        best = int(p.argmax())
        return self.languages[best], float(p[best])

    def accepts(self, language: str, confidence: float) -> bool:
        return language != UNKNOWN and confidence >= self.min_confidence


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _learn(examples: list[tuple[str, np.ndarray]], dimensions: int, epochs: int, rate: float,
           seed: int) -> tuple[LanguageModel, np.ndarray]:
    """A model without rejection, and the confidence of its right predictions for held-back examples."""
    languages = sorted({lang for lang, _ in examples})
    rng = np.random.default_rng(seed)
    y = np.array([languages.index(lang) for lang, _ in examples])
    x = np.stack([found for _, found in examples])
    held = np.arange(len(x)) % 5 == 4
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    layer, bias = np.zeros((dimensions, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    rows = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(rows), max(1, len(rows) // 32)):
            mean = embeddings[x[batch]].mean(axis=1)
            error = (softmax(mean @ layer + bias) - np.eye(len(languages), dtype=np.float32)[y[batch]]) / len(batch)
            to_embeddings = error @ layer.T * (step / DRAWN * 32)
            layer -= step * mean.T @ error
            bias -= step * error.sum(axis=0)
            for d in range(dimensions):
                embeddings[:, d] -= np.bincount(x[batch].ravel(), np.repeat(to_embeddings[:, d], DRAWN), BUCKETS)
    model = LanguageModel(languages, (embeddings @ layer).astype(np.float32), bias.astype(np.float64))
    if not held.any():
        return model, np.zeros(0)
    logits, right = model.weights[x[held]].mean(axis=1) + bias, y[held]

    def loss(temperature: float) -> float:
        return -np.log(softmax(logits / temperature)[np.arange(len(right)), right] + 1e-12).mean()
    model.temperature = min(np.geomspace(0.2, 5, 30), key=loss)
    p = softmax(logits / model.temperature)
    return model, p.max(axis=1)[p.argmax(axis=1) == right]


def train(examples: list[tuple[str, np.ndarray]], dimensions: int = 16, epochs: int = 30,
          rate: float = 2.0, max_rejected: float = 0.001, seed: int = 7) -> LanguageModel:
    """Fit on (language, drawn subwords); every fifth example calibrates."""
    if not examples:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    model, sure = _learn(examples, dimensions, epochs, rate, seed)
    if len(sure) and len(model.languages) > 1:
        highest = 0.0  # confidence in a text of a language left out
        for part in range(min(LEFT_OUT, len(model.languages))):
            left_out = set(model.languages[part::LEFT_OUT])
            others, _ = _learn([e for e in examples if e[0] not in left_out], dimensions, epochs, rate, seed)
            for lang, found in examples:
                if lang in left_out:
                    logits = others.weights[found].mean(axis=0) + others.bias
                    highest = max(highest, float(softmax(logits / others.temperature).max()))
        model.min_confidence = min(float(np.nextafter(highest, 2)), float(np.quantile(sure, max_rejected, method="lower")))
    return model


def fit(docs: DataFrame, per_language: int = 600) -> LanguageModel:
    """Train on the text and lang of at most ``per_language`` documents of each language.

    They are those with the smallest hash of their doc_id, so the choice is
    the same in every run.  Rows without lang or text are not used.
    """
    known = docs.where("lang is not null and text is not null")
    texts = known.join(F.broadcast(chosen_ids(known, per_language, by="lang")), "doc_id", "left_semi")

    def draw(batch: pa.RecordBatch) -> dict:
        drawn = [np.random.default_rng(len(t)).choice(subwords(t), DRAWN).astype(np.int32).tobytes()
                 for t in batch.column(1).to_pylist()]
        return {"lang": batch.column(0), "drawn": drawn}
    rows = map_batches(texts.select("lang", "text"), draw, "lang string, drawn binary").collect()
    return train([(r.lang, np.frombuffer(r.drawn, np.int32)) for r in sorted(rows, key=lambda r: (r.drawn, r.lang))])


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) of every row, from its whole text alone.

    Null texts and texts without a letter are ``und`` and not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of(batch: pa.RecordBatch) -> dict:
        found = [shared.value.predict(t) for t in batch.column(1).to_pylist()]
        return {"doc_id": batch.column(0), "lang_pred": pa.array([x for x, _ in found], pa.string()),
                "score": pa.array([p for _, p in found], pa.float64()),
                "accepted": pa.array([shared.value.accepts(*x) for x in found], pa.bool_())}
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), of,
                       "doc_id long, lang_pred string, score double, accepted boolean")


def keep_recognised(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language is recognised, with their columns unchanged; not those with a null or empty text."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches):
        for batch in batches:
            accepted = [shared.value.accepts(*shared.value.predict(t)) for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(accepted, pa.bool_()))
    return docs.mapInArrow(run, docs.schema)


def fold(doc_id: Column, folds: int) -> Column:
    """A stable split of documents: CRC-32 of the doc_id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))
