"""Scoring texts with a class-based n-gram language model.

Every word belongs to an item: common words are items of their own, all others,
words never seen included, share the item of their last letters.  Exchange
clustering moves items between classes to make the training text more likely.
It first settles the most frequent words and the endings, one at a time and
until none moves.  Then, in sweeps over the training text, the classes around
every other common word are counted, and each goes to the class that fits best.
A word's probability is that of its class after the previous word's class, times
that of its item within the class, times that of the word within its item, all
smoothed.

Words are counted over all training documents.  The counts of common words go
to every task; texts are joined with the rest, so the vocabulary may outgrow any
machine.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstream.llm.texts import lower_words, utf8
from adstream.session import checkpoint_root, run_folder

END = b""  # the token after a text's last word, and the context of its first
ENDINGS, LAST_BYTES = 500, 3
FREQUENT, CLASSES = 1000, 64
# Words that have a class and a count of their own in every task.
COMMON = 200_000
# Sweeps over the text in which common words change classes.
SWEEPS = 2
# Tokens whose surroundings are put together before they are passed on.
TOKENS = 4_000_000
# Distinct words counted before they are passed on.
HELD = 400_000
SMOOTH = 0.5


def ending(word: bytes) -> int:
    return zlib.crc32(word[-LAST_BYTES:]) % ENDINGS


class Numbers(dict):
    """The number of each listed word; for others, -1 - ``ending``."""

    def __init__(self, words: list[bytes]):
        super().__init__(zip(words, range(len(words))))

    def __missing__(self, word: bytes) -> int:
        return -1 - ending(word)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, count) of all texts, each with one END."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "word": pa.array(counts.keys(), pa.binary()), "ending": pa.array(map(ending, counts), pa.int32()),
                "count": pa.array(counts.values(), pa.int64())})
        for texts in batches:
            for text in utf8(texts.column(0)):
                counts.update(lower_words(text))
                counts[END] += 1
            if len(counts) > HELD:
                yield batch()
                counts.clear()
        if counts:
            yield batch()
    return (docs.select("text").mapInArrow(run, "word binary, ending int, count long")
            .groupBy("word", "ending").agg(F.sum("count").alias("count")))


def encode(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """Each text, and the END after it, as numbers: common ``words`` by place, then endings."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Numbers(shared.value)

        def of(text: bytes) -> bytes:
            found = numbers.of([*lower_words(text), END])
            return np.where(found < 0, len(shared.value) - 1 - found, found).astype(np.int32).tobytes()
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"tokens": pa.array(map(of, utf8(batch.column(0))), pa.binary())})
    path = run_folder(docs.sparkSession, "encoded_texts")
    docs.select("text").mapInArrow(run, "tokens binary").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The tokens of many whole texts in a row, after an END."""
    waiting, size = [], 0
    for batch in batches:
        for tokens in batch.column(0).to_pylist():
            waiting.append(tokens)
            size += len(tokens) // 4
            if size > TOKENS:
                yield np.r_[np.int32(0), np.frombuffer(b"".join(waiting), np.int32)]
                waiting, size = [], 0
    if waiting:
        yield np.r_[np.int32(0), np.frombuffer(b"".join(waiting), np.int32)]


def count_pairs(encoded: DataFrame, group: np.ndarray) -> np.ndarray:
    """How often each group of tokens follows each other one; ``group`` gives that of every token."""
    shared, groups = encoded.sparkSession.sparkContext.broadcast(group), int(group.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(groups * groups, np.int64)
        for tokens in _runs(batches):
            found = shared.value[tokens]
            counts += np.bincount(found[:-1] * groups + found[1:], minlength=len(counts))
        pairs = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"pair": pairs, "count": counts[pairs]})
    found = (encoded.mapInArrow(run, "pair long, count long")
             .groupBy("pair").agg(F.sum("count").alias("count")).toArrow())  # at most groups * groups rows
    pairs = np.zeros(groups * groups)
    pairs[found["pair"].to_numpy()] = found["count"].to_numpy()
    return pairs.reshape(groups, groups)


def _surroundings(shared, first: int, last: int):
    """(word, around): the classes before and after each occurrence of the words from ``first`` to ``last``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _runs(batches):
            classes = shared.value[tokens].astype(np.uint8)
            at = np.flatnonzero((tokens >= first) & (tokens < last))  # END is no such word, so there is always a next token
            at = at[np.argsort(tokens[at], kind="stable")]
            words, starts = np.unique(tokens[at], return_index=True)
            around = np.stack([classes[at - 1], classes[at + 1] + CLASSES], axis=1).astype(np.uint8)
            offsets = np.r_[2 * starts, around.size].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.int32()), pa.Array.from_buffers(
                    pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(around)])], names=["word", "around"])
    return run


def _best_classes(fit: np.ndarray, size: np.ndarray):
    """(word, class) for words that arrive sorted; a word may go on in the next batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, np.int64), np.empty((0, 2 * CLASSES))

        def decided(words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            gain = counts @ fit - counts[:, :CLASSES].sum(axis=1)[:, None] * size
            return pa.RecordBatch.from_pydict({"word": words, "class": gain.argmax(axis=1)})
        for batch in batches:
            words, place = np.unique(np.r_[held[0], batch.column(0).to_numpy()], return_inverse=True)
            if not len(words):
                continue
            counts = np.zeros((len(words), 2 * CLASSES))
            counts[place[:len(held[0])]] += held[1]
            around = batch.column(1).to_pylist()
            rows = np.repeat(place[len(held[0]):], [len(a) for a in around])
            codes = np.frombuffer(b"".join(around), np.uint8)
            counts += np.bincount(rows * 2 * CLASSES + codes, minlength=counts.size).reshape(counts.shape)
            held = words[-1:], counts[-1:]
            if len(words) > 1:
                yield decided(words[:-1], counts[:-1])
        if len(held[0]):
            yield decided(*held)
    return run


def sweep(encoded: DataFrame, classes: np.ndarray, pairs: np.ndarray, first: int, last: int) -> np.ndarray:
    """``classes`` after each word from ``first`` to ``last`` went to the class that fits the classes around it best.

    ``pairs`` counts how often classes follow each other.  All words move at
    once, each judged by the present classes of the others.
    """
    follow = pairs + SMOOTH
    follow = np.log(follow / follow.sum(axis=1, keepdims=True))
    fit = np.concatenate([follow, follow.T])  # by class before, then by class after
    fit[:, 0] = -1e9  # only END is in its class
    around = encoded.mapInArrow(_surroundings(encoded.sparkSession.sparkContext.broadcast(classes), first, last),
                                "word int, around binary")
    found = (around.repartition("word").sortWithinPartitions("word")
             .mapInArrow(_best_classes(fit, np.log(pairs.sum(axis=0) + SMOOTH)), "word long, class long")
             .toArrow())  # one short row for each common word
    moved = classes.copy()
    moved[found["word"].to_numpy()] = found["class"].to_numpy()
    return moved


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """The class of each item; item 0 (END) keeps class 0 to itself.

    Each item in turn is moved to the class that makes the text most likely,
    until a sweep moves none.
    """
    items = len(pairs)
    own = np.random.default_rng(0).integers(1, classes, items)
    own[0] = 0
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member  # counts of each item with the classes around it
    table = member.T @ after
    totals = pairs.sum(axis=1), pairs.sum(axis=0)
    busy = [i for i in np.argsort(-totals[0], kind="stable") if i and totals[0][i] + totals[1][i]]
    moved = 1
    while moved:
        moved = 0
        for i in busy:
            old, twice = own[i], pairs[i, i]
            right, left = after[i].copy(), before[i].copy()
            right[old] -= twice
            left[old] -= twice
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= twice
            now, corner = _x_log_x(table), np.diag(table)
            rows, columns = _x_log_x(table + right) - now, _x_log_x(table + left[:, None]) - now
            gain = (rows.sum(axis=1) - np.diag(rows) + columns.sum(axis=0) - np.diag(columns)
                    + _x_log_x(corner + right + left + twice) - _x_log_x(corner))
            for total, sums in zip((totals[0][i], totals[1][i]), (table.sum(axis=1), table.sum(axis=0))):
                gain -= _x_log_x(sums + total) - _x_log_x(sums)
            gain[0] = -np.inf
            best = int(gain.argmax())
            # every move must gain something, so the moves come to an end
            new = own[i] = best if gain[best] > gain[old] + 1e-6 * (1 + abs(gain[old])) else old
            table[new] += right
            table[:, new] += left
            table[new, new] += twice
            if new != old:
                moved += 1
                for around, counts in ((after, pairs[:, i]), (before, pairs[i])):
                    around[:, old] -= counts
                    around[:, new] += counts
    return own


@dataclass
class ClassModel:
    """Logarithms are decimal.  ``words`` are the common ones with their
    counts; ``follow`` is by class and class, ``classes`` and ``item_share`` are
    by item, the common words and then the endings, and include what the words
    of an ending share."""
    words: list[bytes]
    counts: np.ndarray
    tokens: int
    types: int
    classes: np.ndarray
    follow: np.ndarray
    item_share: np.ndarray


def common_words(counts: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """END and at most ``COMMON`` words, the most frequent first, with their counts.

    Words are first numbered by the size of their count, in steps of a few per
    cent, so that only the chosen ones and a few hundred sums reach the driver.
    """
    words, size = counts.where(F.col("word") != END), F.floor(16 * F.log2("count"))
    sums = sorted(map(tuple, words.groupBy(size).count().collect()), reverse=True)
    taken, least = 0, None
    for level, n in sums:
        taken += n
        if taken > COMMON:
            break
        least = level
    chosen = words.where(size >= least if least is not None else F.lit(False)).select("word", "count").toArrow()
    found = sorted(zip(chosen["count"].to_pylist(), chosen["word"].to_pylist()), key=lambda x: (-x[0], x[1]))
    ends = counts.where(F.col("word") == END).agg(F.sum("count")).first()[0] or 0
    return [END, *(w for _, w in found)], np.array([ends, *(n for n, _ in found)], np.int64)


def fit(docs: DataFrame, counts: DataFrame) -> ClassModel:
    """Train on ``docs``, whose words were counted before."""
    words, known = common_words(counts)
    totals = counts.groupBy("ending").agg(F.sum("count"), F.count(F.lit(1))).collect()
    tokens, types = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for e, n, v in totals:
        tokens[e], types[e] = n, v
    everything = int(tokens.sum()), int(types.sum())
    endings = np.array([ending(w) for w in words])
    np.subtract.at(tokens, endings, known)
    np.subtract.at(types, endings, known > 0)

    encoded, frequent = encode(docs, words), min(FREQUENT, len(words))
    group = np.r_[np.arange(frequent), frequent + endings[frequent:], frequent + np.arange(ENDINGS)]
    classes = exchange(count_pairs(encoded, group))[group]
    pairs = _class_pairs(encoded, classes)
    for _ in range(SWEEPS if frequent < len(words) else 0):
        classes = sweep(encoded, classes, pairs, frequent, len(words))
        pairs = _class_pairs(encoded, classes)

    follow, seen = pairs + SMOOTH, np.r_[known, tokens] + SMOOTH
    share = np.log10(seen / np.bincount(classes, seen, CLASSES)[classes])
    share[len(words):] -= np.log10(tokens + SMOOTH * (types + 1))
    return ClassModel(words, known, *everything, classes, np.log10(follow / follow.sum(axis=1, keepdims=True)), share)


def _class_pairs(encoded: DataFrame, classes: np.ndarray) -> np.ndarray:
    pairs, found = np.zeros((CLASSES, CLASSES)), count_pairs(encoded, classes)
    pairs[:len(found), :len(found)] = found
    return pairs


def score(docs: DataFrame, counts: DataFrame, model: ClassModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "row long, doc_id long, word binary, times long, tokens long, known long, base double, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, row = shared.value, TaskContext.get().partitionId() << 33
        numbers, log_counts = Numbers(m.words), np.log10(m.counts + SMOOTH)
        share_of_one = np.log10(m.tokens + SMOOTH * (m.types + 1))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                row += 1
                words = [*lower_words(text), END]
                found = numbers.of(words)
                common = found[found >= 0]
                items = np.where(found < 0, len(m.words) - 1 - found, found)
                classes = m.classes[items]
                total = m.follow[np.r_[0, classes[:-1]], classes].sum() + m.item_share[items].sum()
                # the text's own row has a key of its own, no word holds a space
                rows.append((row, doc_id, b" %d" % row, 0, len(words), int((m.counts[common] > 0).sum()),
                             log_counts[common].sum() - len(words) * share_of_one, total))
                rare = Counter(words[i] for i in np.flatnonzero(found < 0))
                rows += [(row, None, word, times, 0, 0, 0.0, 0.0) for word, times in rare.items()]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.int64(),
                                                                 pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                    names=["row", "doc_id", "word", "times", "tokens", "known", "base", "score"])
    parts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
    rare = F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + SMOOTH)
    found = parts.join(counts.select("word", "count"), "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + rare).alias("base_score"), F.sum(F.col("score") + rare).alias("score"))
    return found.select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                        "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every row of ``docs`` with a model of those for which ``learn`` holds.

    A null text counts as empty: its only token is the end.  Without any
    training text all words are equally unknown.
    """
    checkpoint_root(docs.sparkSession)
    counts = count_words(docs.where(learn)).checkpoint()
    return score(docs, counts, fit(docs.where(learn), counts))
