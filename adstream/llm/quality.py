"""Quality rules whose thresholds carry a guarantee.

A document is measured by simple ratios (symbols per word, repeated phrases,
repeated lines, exclamation marks) and rejected if any is over its cutoff.
The cutoffs of each stratum are learned from labelled documents.  The bad ones
alone set a path from no cutoff at all to ever stricter ones, so it does not
depend on the good ones.  Along it, each rule as a whole is tested against the
hypothesis that it rejects more than the allowed share of good documents, by
the exact binomial tail, up to the first rule that fails.  Tests in such a
fixed order need no correction for their number; only the number of strata
divides the error level.  So with the stated confidence no stratum loses more
than ``max_false_rejection`` of its good documents to the learned rules,
whichever is chosen.  Of the rules that pass, the one that best separates bad
from good is used; where none passes (too few labels, or a new stratum), the
ratios reject nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstream.llm.expressions import indices, let, windows, words
from adstream.session import checkpoint_root, run_folder

SYMBOLS = r"[#*$%&|<>]+"
RATIOS = ["symbols", "repeated_words", "repeated_lines", "exclamations"]
CUTOFFS = [n / 100 for n in range(2, 50, 4)] + [n / 10 for n in range(5, 20, 3)]
REPEAT_WINDOW = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# stratum -> ratio -> cutoff
Cutoffs = dict[str, dict[str, float]]


def _repeat_words(word_list: Column) -> Column:
    """Words that lie in a window of three that occurs more than once."""
    def covered(starts: Column) -> Column:
        """Words under windows of three that begin at these places."""
        gaps = F.transform(indices(F.size(starts) - 1),
                           lambda i: F.least(F.get(starts, i + 1) - F.get(starts, i), F.lit(REPEAT_WINDOW)))
        return (F.when(F.size(starts) > 0, F.aggregate(gaps, F.lit(REPEAT_WINDOW), lambda a, b: a + b))
                .otherwise(0))

    def repeated(by_hash: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(by_hash, i)["hash"] == F.get(by_hash, j)["hash"], F.lit(False))
        twice = F.filter(indices(F.size(by_hash)),
                         lambda i: F.when(i > 0, same(i, i - 1)).otherwise(False) | same(i, i + 1))
        return F.sort_array(F.transform(twice, lambda i: F.get(by_hash, i)["at"]))

    hashed = F.transform(windows(word_list, REPEAT_WINDOW), lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return let(let(F.sort_array(hashed), repeated), covered)


def measures(text: Column) -> Column:
    """A struct of counts of one text; all are zero for null and empty texts."""
    text = F.coalesce(text, F.lit(""))

    def removed(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    return let(F.struct(words(text).alias("words"), of_lines.alias("lines")), lambda x: F.struct(
        F.size(x["words"]).cast("long").alias("n_words"),
        F.aggregate(x["words"], F.lit(0).cast("long"), lambda total, w: total + F.length(w)).alias("word_chars"),
        removed(SYMBOLS).cast("long").alias("n_symbols"),
        x["lines"]["dup"].cast("long").alias("n_dup_lines"),
        let(x["words"], _repeat_words).cast("long").alias("n_repeat_words"),
        x["lines"]["n"].cast("long").alias("n_lines"),
        removed("!+").cast("long").alias("n_exclamations")))


def base_failed(m: Column) -> Column:
    """Too short, or made mostly of repeated phrases."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def _ratios(m: Column) -> dict[str, Column]:
    each_word = F.greatest(m["n_words"], F.lit(1))
    return {"symbols": m["n_symbols"] / each_word,
            "repeated_words": m["n_repeat_words"] / each_word,
            "repeated_lines": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
            "exclamations": m["n_exclamations"] / each_word}


def binomial_tail(k: int, n: int, rate: float) -> float:
    """Chance of at most ``k`` successes in ``n`` trials."""
    return sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                        + i * math.log(rate) + (n - i) * math.log1p(-rate)) for i in range(k + 1))


def _path(bad: Counter[tuple[int, ...]]) -> Iterator[tuple[int, ...]]:
    """Ever stricter rules, each a place in ``CUTOFFS`` for every ratio.

    Each step tightens the ratio that catches the most further bad documents
    for each place it moves; the path ends when no ratio catches any more.
    """
    rule = (len(CUTOFFS),) * len(RATIOS)  # no cutoff
    while True:
        bad = Counter({levels: n for levels, n in bad.items() if not _rejects(rule, levels)})
        best, step = 0.0, rule
        for ratio, place in enumerate(rule):
            at_level: Counter[int] = Counter()
            for levels, n in bad.items():
                at_level[levels[ratio]] += n
            caught = 0
            for to in range(place - 1, -1, -1):
                caught += at_level[to + 1]
                if caught / (place - to) > best:
                    best, step = caught / (place - to), (*rule[:ratio], to, *rule[ratio + 1:])
        if step == rule:
            return
        rule = step
        yield rule


def _rejects(rule: tuple[int, ...], levels: tuple[int, ...]) -> bool:
    return any(level > place for level, place in zip(levels, rule))


def fit_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.04,
                error: float = 0.05) -> Cutoffs:
    """Learn cutoffs from rows (stratum, measures, good).

    Only counts per stratum and combination of levels reach the driver; a
    ratio's level is the number of ``CUTOFFS`` it is over.  Rows that the base
    rules reject, and rows without a label, play no part.
    """
    m = F.col("measures")
    rows = labelled.where(~base_failed(m) & F.col("good").isNotNull())
    levels = [sum(((ratio > cutoff).cast("int") for cutoff in CUTOFFS), F.lit(0)).alias(name)
              for name, ratio in _ratios(m).items()]
    counts: dict[str, dict[bool, Counter[tuple[int, ...]]]] = {}
    for stratum, good, *found, n in rows.groupBy("stratum", "good", *levels).count().collect():
        counts.setdefault(stratum, {True: Counter(), False: Counter()})[good][tuple(found)] += n
    chosen: Cutoffs = {}
    for stratum, by_label in counts.items():
        good, bad = by_label[True], by_label[False]
        best = 0.0
        for rule in _path(bad) if good else ():
            lost, caught = (sum(n for x, n in c.items() if _rejects(rule, x)) for c in (good, bad))
            if binomial_tail(lost, good.total(), max_false_rejection) > error / len(counts):
                break
            gain = caught / bad.total() - lost / good.total()
            if gain > best:
                best = gain
                chosen[stratum] = {name: CUTOFFS[place] for name, place in zip(RATIOS, rule) if place < len(CUTOFFS)}
    return chosen


def keeps(m: Column, stratum: Column, cutoffs: Cutoffs) -> Column:
    """Whether a measured text passes the base rules and its stratum's cutoffs."""
    ratios, rejected = _ratios(m), F.lit(False)
    for name, rules in sorted(cutoffs.items()):
        over = F.lit(False)
        for ratio, cutoff in rules.items():
            over = over | (ratios[ratio] > cutoff)
        rejected = rejected | ((stratum == name) & over)
    return ~(base_failed(m) | rejected)


def stratum_of(lang: Column) -> Column:
    """Documents are judged by language; those without one form their own stratum."""
    return F.coalesce(lang, F.lit(""))


def _labelled(measured: DataFrame, labels: DataFrame) -> DataFrame:
    marks = labels.where("quality is not null").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    return measured.join(marks, "doc_id").select("stratum", "measures", "good")


def measured(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", stratum_of(F.col("lang")).alias("stratum"), measures(F.col("text")).alias("measures"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every document: doc_id, the counts, base_failed, kept.

    Null and empty texts have zero counts and fail the base rules.  Without
    usable labels only the base rules decide.  Repeated rows are judged alike.
    """
    checkpoint_root(docs.sparkSession)
    m = F.col("measures")
    rows = measured(docs).checkpoint()
    cutoffs = fit_cutoffs(_labelled(rows, labels))
    return rows.select("doc_id", "measures.*", base_failed(m).alias("base_failed"),
                       keeps(m, F.col("stratum"), cutoffs).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged; none with a null or empty text does.

    Documents that pass the base rules are written with their measures, so each
    text is measured once.
    """
    path = run_folder(docs.sparkSession, "measured_documents")
    rows = docs.select(F.struct("*").alias("doc"), stratum_of(F.col("lang")).alias("stratum"),
                       measures(F.col("text")).alias("measures"))
    rows.where(~base_failed(F.col("measures"))).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    cutoffs = fit_cutoffs(_labelled(rows.select("doc.doc_id", "stratum", "measures"), labels))
    return rows.where(keeps(F.col("measures"), F.col("stratum"), cutoffs)).select("doc.*")
