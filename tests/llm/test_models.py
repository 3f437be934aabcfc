"""Held-out accuracy of the text models, and their results for odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from adstream.llm import class_model, language, toxicity

# Made-up languages: each has its own syllables.
SYLLABLES = {"aa": ["ka", "to", "ri", "ne"], "bb": ["schu", "berg", "ent", "ich"], "cc": ["ción", "ñas", "dor", "el"]}


def made_up(lang, chance, words=60):
    return " ".join("".join(chance.choices(SYLLABLES[lang], k=chance.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(4)
    return [(n, made_up(lang, chance), lang) for n, lang in enumerate(chance.choices(list(SYLLABLES), k=300))]


def test_languages_of_unseen_texts(spark, make_docs, texts, odd_rows):
    model = language.fit(make_docs(texts[:200] + [(900, None, "aa"), (901, "text", None)]))
    found = {r.doc_id: r for r in language.predict(make_docs(texts[200:]), model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in texts[200:]) >= 98
    assert all(0 <= r.score <= 1 for r in found.values())
    odd = language.predict(make_docs(odd_rows + [(9, "123 ½ +")]), model).collect()
    unknown = [r.doc_id for r in odd if r.lang_pred == language.UNKNOWN]
    assert sorted(unknown) == [1, 2, 3, 9] and not any(r.accepted for r in odd if r.doc_id in unknown)
    kept = language.keep_recognised(make_docs(texts + [(999, None)]), model)
    assert kept.count() >= 297 and kept.where("text is null").count() == 0 and "row" in kept.columns


def test_texts_in_a_language_that_was_not_learned_are_rejected(spark, make_docs, texts):
    model = language.fit(make_docs([t for t in texts if t[2] != "cc"]))
    assert language.keep_recognised(make_docs([t for t in texts if t[2] == "cc"]), model).count() <= 5
    assert language.keep_recognised(make_docs([t for t in texts if t[2] != "cc"]), model).count() >= 190


def test_language_without_examples(spark, make_docs):
    model = language.fit(make_docs([]))
    assert [tuple(r) for r in language.predict(make_docs([(1, "text")]), model).collect()] == [(1, "und", 0.0, False)]


def test_toxic_words_are_learned_from_positives_alone(spark, make_docs, labels):
    chance = random.Random(6)
    rows, toxic = [], set()
    for n in range(900):  # the insults are made up for the test
        words = made_up("aa", chance, 40).split()
        if n % 8 == 0:
            toxic.add(n)
            words.insert(chance.randrange(40), chance.choice(["grumblehead", "Grumblefoot!", "snorkface,"]))
        rows.append((n, " ".join(words)))
    known = [(n, 1, int(n in toxic)) for n in range(0, 600, 2)] + [(5, None, None), (None, 1, 1)]
    model = toxicity.fit(make_docs(rows[:600]), labels(known))
    found = {r.doc_id: r for r in toxicity.score(make_docs(rows[600:]), model).collect()}
    wrong = [n for n in range(600, 900) if found[n].predicted != (n in toxic)]
    assert len(wrong) <= 3
    odd = toxicity.score(make_docs([(1, None), (2, ""), (3, "grumblehead")]), model).collect()
    assert [r.predicted for r in odd] == [0, 0, 1]
    unlearned = toxicity.fit(make_docs(rows[:10]), labels([]))
    assert toxicity.score(make_docs(rows[:2]), unlearned).where("score = 0").count() == 2


def test_class_model_beats_single_words_and_is_a_distribution(spark, make_docs, texts, odd_rows):
    docs = make_docs(texts + odd_rows)
    found = class_model.score_documents(docs, docs.doc_id < 200).collect()
    assert len(found) == len(texts + odd_rows)
    held = [r for r in found if r.doc_id is not None and 200 <= r.doc_id]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 100
    empty = [r for r in found if r.doc_id in (1, 2, 3) and r.n_tokens == 1]
    assert len(empty) == 3 and all(r.n_known == 1 for r in empty)

    counts = class_model.count_words(make_docs(texts))
    model = class_model.fit(make_docs(texts), counts)
    words = [bytes(r.word) for r in counts.select("word").collect() if bytes(r.word)]
    one_word = make_docs([(n, w.decode()) for n, w in enumerate(words)])
    end = class_model.score(make_docs([(0, "")]), counts, model).first().score
    # the chance of each known word as a text's first one: the text's score without that of the end after it
    after = {w: model.follow[model.classes[n], 0] + model.item_share[0] for n, w in enumerate(model.words)}
    scores = class_model.score(one_word, counts, model).collect()
    total = 10 ** end + sum(10 ** (r.score - after[words[r.doc_id]]) for r in scores)
    assert 0.5 < total <= 1 + 1e-9


def test_exchange_finds_alternating_classes():
    chance = np.random.default_rng(1)
    pairs = np.zeros((21, 21))
    for i in range(1, 21):  # words 1-10 are followed by words 11-20 and the other way round
        others = range(11, 21) if i <= 10 else range(1, 11)
        pairs[i, list(others)] = chance.integers(5, 9, 10)
    own = class_model.exchange(pairs, classes=3)
    assert own[0] == 0 and len(set(own[1:11])) == 1 and len(set(own[11:])) == 1 and own[1] != own[11]


def test_class_model_without_training_text(spark, make_docs):
    docs = make_docs([(1, "some text")])
    row, = class_model.score_documents(docs, docs.doc_id < 0).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.base_score == pytest.approx(0)


def test_base_score_is_the_plain_formula(spark, make_docs, texts, odd_rows):
    rows = texts[:60] + [(100 + n, t) for n, (_, t) in enumerate(odd_rows)]
    words = {r[0]: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), r[1] or "")), ""] for r in rows}
    docs = make_docs(rows)
    known = Counter(w for i in words if i % 3 for w in words[i])
    total, types = known.total(), len(known)
    found = {r.doc_id: r for r in class_model.score_documents(docs, docs.doc_id % 3 != 0).collect()}
    for i, text in words.items():
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (types + 1))) for w in text)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(text), sum(w in known for w in text), total)


def test_words_go_to_the_class_that_fits_best(spark):
    """A sweep against the same choice in plain numpy, with words that occur in many batches."""
    chance = np.random.default_rng(3)
    texts = [np.r_[chance.integers(1, 60, 50), 0].astype(np.int32) for _ in range(40)]
    encoded = spark.createDataFrame([(t.tobytes(),) for t in texts], "tokens binary").repartition(5)
    classes = np.r_[0, chance.integers(1, 6, 59)]
    pairs, around = np.zeros((class_model.CLASSES,) * 2), np.zeros((60, 2, class_model.CLASSES))
    for text in texts:
        for before, word in zip(np.r_[0, text[:-1]], text):
            pairs[classes[before], classes[word]] += 1
            around[word, 0, classes[before]] += 1
            around[before, 1, classes[word]] += 1
    np.testing.assert_array_equal(class_model._class_pairs(encoded, classes), pairs)
    follow = np.log((pairs + 0.5) / (pairs + 0.5).sum(axis=1, keepdims=True))
    fit = around[:, 0] @ follow + around[:, 1] @ follow.T - np.outer(around[:, 0].sum(axis=1), np.log(pairs.sum(axis=0) + 0.5))
    fit[:, 0] = -np.inf
    expected = np.where((np.arange(60) >= 10) & (np.arange(60) < 50), fit.argmax(axis=1), classes)
    np.testing.assert_array_equal(class_model.sweep(encoded, classes, pairs, 10, 50), expected)


def test_empty_tables(spark, make_docs, labels):
    none = make_docs([])
    assert class_model.score_documents(none, none.doc_id > 0).count() == 0
    assert toxicity.score(none, toxicity.fit(none, labels([]))).count() == 0
    assert language.predict(none, language.fit(none)).count() == 0
