"""Quality rules, licence notices and fingerprints against plain Python."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adstream.llm import licenses, quality, sketches

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_quality_counts(spark, make_docs, odd_rows, labels):
    chance = random.Random(8)
    rows = odd_rows + [(100 + n, "".join(chance.choices(["a ", "b ", "c\n", "#", " d", "\n", "\x0b", "!"], k=80)))
                       for n in range(200)]
    found = quality.judge(make_docs(rows), labels([])).collect()
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found]
    assert sorted(map(repr, got)) == sorted(repr((i, *plain_counts(t))) for i, t in rows)
    assert all(r.kept == (not r.base_failed) for r in found)  # nothing was labelled


def clean(chance):
    return " ".join(f"w{chance.randrange(10 ** 6)}" for _ in range(80))


def test_learned_cutoffs_keep_good_documents(spark, make_docs, labels):
    chance = random.Random(9)
    rows, marks = [], []
    for n in range(3000):
        bad = n % 3 == 0
        text = clean(chance)
        rows.append((n, text.replace(" ", "### ") if bad else text, "en"))
        marks.append((n, int(not bad), None))
    docs = make_docs(rows + [(5000, clean(chance).replace(" ", "### "), "xx"), (5001, None, "en")])
    kept = {r.doc_id for r in quality.keep_good(docs, labels(marks + [(None, 1, 0), (1, None, 0)])).collect()}
    assert {n for n in range(3000) if n % 3} <= kept
    assert not {n for n in range(3000) if n % 3 == 0} & kept
    assert 5000 in kept  # no labels for its language, so no cutoff
    assert 5001 not in kept


def test_too_few_labels_give_no_cutoff(spark, make_docs, labels):
    chance = random.Random(9)
    docs = make_docs([(n, clean(chance).replace(" ", "### " if n % 2 else " "), "en") for n in range(40)])
    assert quality.keep_good(docs, labels([(n, int(n % 2 == 0), 0) for n in range(40)])).count() == 40


def test_some_hundred_labels_teach_cutoffs_in_each_of_four_languages(spark, make_docs, labels):
    chance = random.Random(12)
    bad = {n for n in range(640) if n // 4 % 5 == 0}
    docs = make_docs([(n, clean(chance).replace(" ", "### " if n in bad else " "), "abcd"[n % 4]) for n in range(640)])
    kept = quality.keep_good(docs, labels([(n, int(n not in bad), 0) for n in range(640)]))
    assert {r.doc_id for r in kept.collect()} == set(range(640)) - bad


def test_binomial_tail():
    assert quality.binomial_tail(0, 10, 0.1) == pytest.approx(0.9 ** 10)
    assert quality.binomial_tail(10, 10, 0.3) == pytest.approx(1)


def test_licence_notices(spark, make_docs, odd_rows):
    chance = random.Random(10)
    rows = [(n, "\n".join(clean(chance) + "." for _ in range(4))) for n in range(60)]
    planted = {61: ("MIT", "Released under the MIT License."), 62: ("GPL-3.0", licenses.NOTICES["GPL-3.0"][1]),
               63: ("Apache-2.0", licenses.NOTICES["Apache-2.0"][1].replace("you may not", "you\nmay not"))}
    rows += [(n, f"{clean(chance)}.\n{notice}\nAnd {clean(chance)}") for n, (_, notice) in planted.items()]
    rows += [(70, "The MIT released a statement under pressure."), (71, "A license plate was lost.")]
    docs = make_docs(rows + odd_rows)
    found = licenses.scan(docs, licenses.fit(docs)).collect()
    assert {r.doc_id: r.family for r in found} == {n: family for n, (family, _) in planted.items()}
    assert all(r.paragraph == 1 and r.similarity >= 0.8 for r in found)


def test_every_notice_is_found_alone_and_after_many_words(spark, make_docs):
    """Each family's notices on a line of their own, and in one long paragraph after 1,000 other words."""
    chance = random.Random(13)
    ordinary = [(n, "\n".join(clean(chance) + "." for _ in range(4))) for n in range(200)]
    model = licenses.fit(make_docs(ordinary))
    notices = [(family, notice) for family, texts in licenses.NOTICES.items() for notice in texts]
    for words in (0, 300, 1000):
        rows = [(n, " ".join(f"w{chance.randrange(10 ** 6)}" for _ in range(words)) + f" {notice} " + clean(chance) * (words > 0))
                for n, (_, notice) in enumerate(notices)]
        found = {(r.doc_id, r.family) for r in licenses.scan(make_docs(rows), model).collect()}
        missed = [notices[n] for n in range(len(notices)) if (n, notices[n][0]) not in found]
        assert not missed and len(found) == len(notices)
    assert licenses.scan(make_docs(ordinary), model).count() == 0


def test_pairs_of_notices_are_split_like_paragraphs(spark):
    rows = [(notice, n) for n, notices in enumerate(licenses.NOTICES.values()) for notice in notices]
    found = spark.createDataFrame(rows, "text string, n int").select("n", licenses.similarities(F.col("text")).alias("s"))
    assert all(r.s[r.n] == 1.0 == max(r.s) for r in found.collect())


def shingles(text):
    words = WORD.findall(text)
    return set(zip(*[words[i:] for i in range(5)])) if len(words) >= 5 else {tuple(words)} - {()}


def test_fingerprints_of_edited_texts(spark, make_docs, odd_rows):
    chance = random.Random(11)
    rows = [(n * 7, " ".join(f"w{chance.randrange(50)}" for _ in range(chance.choice([0, 3, 30, 90])))) for n in range(2500)]
    rows += [(None, "no id"), (10 ** 15, "far away")] + [(10 ** 9 + i, t) for i, t in odd_rows if i and i != 4]
    found = {r.doc_id: r for r in sketches.compare_with_edited(make_docs(rows)).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert len(found) == len(rows)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after, r = text or "", after or "", found[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        if len(text) < 1000:  # few enough shingles for exact results
            for value, other in ((r.near_edited, edited), (r.near_next, after)):
                both, either = shingles(text) & shingles(other), shingles(text) | shingles(other)
                if len(either) < sketches.SIZE:
                    assert value == pytest.approx(len(both) / len(either) if either else 1)


def test_a_far_off_id_leaves_ranges_even(spark, make_docs):
    docs = make_docs([(n * n, "x") for n in range(5000)] + [(2 ** 60, "x"), (-2 ** 60, "x"), (None, "x")])
    limits = sketches._limits(docs, 20)
    found = docs.select("doc_id", sketches._range_of(F.col("doc_id"), limits).alias("range")).collect()
    assert all(r.range == (-1 if r.doc_id is None else sum(limit < r.doc_id for limit in limits)) for r in found)
    assert max(Counter(r.range for r in found).values()) < 400


def test_sketches_merge(spark):
    parts = spark.range(40).select((F.col("id") % 3).alias("part"), F.concat_ws(" ", F.transform(
        F.sequence(F.lit(0), F.lit(60)), lambda i: (i * 13 + F.col("id") * 7) % 1009)).alias("text"))
    merged = sketches.merge_groups(parts.select("part", sketches.sketch(F.col("text")).alias("sketch")), ["part"])
    for row in merged.collect():
        texts = parts.where(F.col("part") == row.part).select(sketches.sketch(F.col("text"), 10 ** 6)).collect()
        assert row.sketch == sorted({h for t in texts for h in t[0]})[:sketches.SIZE]
    whole = spark.createDataFrame([(" ".join(map(str, range(3000))),)], "text string")
    estimate = whole.select(sketches.distinct_shingles(sketches.sketch(F.col("text")))).first()[0]
    assert estimate == pytest.approx(2996, rel=0.3)


def test_empty_tables(spark, make_docs, labels):
    none = make_docs([])
    assert quality.judge(none, labels([])).count() == 0
    assert quality.keep_good(none, labels([])).count() == 0
    assert sketches.compare_with_edited(none).count() == 0
    assert licenses.scan(none, licenses.fit(none)).count() == 0
