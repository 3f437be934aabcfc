"""Hard negatives against a brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from adstream.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<bigint>, length string, score int, anchor_id int"


def brute_force(rows, positives=5, negatives=3):
    """(anchor, positive, rank, negative, their scores) by scoring everything against every anchor."""
    def score(a, b):
        return sum(x * y for x, y in zip(a, b))
    expected = []
    for i, label, v in rows:
        if i % 5:
            continue
        ranked = sorted((-score(v, w), j, m) for j, m, w in rows if j != i)
        for p, j, m in [r for r in ranked if r[2] == label][:positives]:
            fitting = [(s, k) for s, k, n in ranked if n != label and -50 * p <= -100 * s <= -95 * p]
            expected += [(i, j, rank + 1, k, -p, -s) for rank, (s, k) in enumerate(fitting[:negatives])]
    return sorted(expected)


def found(spark, rows, **parameters):
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    return sorted(map(tuple, hard_negatives.mine(df, F.col("vec_id") % 5 == 0, **parameters).collect()))


@pytest.mark.parametrize("spread", [2, 60])  # small numbers give many ties
def test_same_as_brute_force(spark, spread):
    chance = np.random.default_rng(spread)
    centres = chance.integers(-spread, spread + 1, (6, 8))
    rows = [(n, int(chance.integers(3)),
             (centres[n % 6] * chance.integers(1, 5) + chance.integers(-1, 2, 8)).tolist()) for n in range(300)]
    assert found(spark, rows, group_rows=70) == brute_force(rows)


def test_odd_rows_take_no_part(spark):
    rows = [(0, 1, [3, 0]), (1, 1, [2, 1]), (2, 2, [1, 1]), (3, 2, [1]), (4, 1, []), (5, 2, [0, 0]), (6, 2, [-4, 1])]
    odd = [(7, None, [9, 9]), (None, 1, [9, 9]), (8, 1, None), *rows[:3]]  # nulls and repeated rows
    assert found(spark, rows + odd) == brute_force(rows)
    assert found(spark, []) == []
    assert found(spark, [(5, 1, [1, 2])]) == []


def test_whole_numbers(spark):
    df = spark.createDataFrame([([0.5, -0.001],), ([float("nan")],), ([None, 1.0],), ([float("inf")],), (None,), ([],)],
                               "v array<double>")
    assert [r[0] for r in df.select(hard_negatives.whole_numbers(F.col("v"))).collect()] == [
        [128, -1], None, None, None, None, []]


def test_bounds_keep_every_match():
    """Pairs found through the sorted lists are those that scoring everything finds."""
    chance = np.random.default_rng(4)
    vectors = np.floor(chance.normal(0, 1, (400, 6)) * chance.integers(1, 60, (400, 1)))
    vectors[::9] = 0
    bucket = hard_negatives._Rows(np.arange(400), np.zeros(400), vectors)
    anchors = hard_negatives._Rows(np.arange(50), np.zeros(50), vectors[:50])
    scores = anchors.vectors @ bucket.vectors.T
    for share in (-10, 50, 90, 99, 100):
        needed = np.full(50, -5.0) if share < 0 else np.percentile(scores, share, axis=1)
        a, r, score = hard_negatives._matches(bucket, anchors, needed)
        assert sorted(zip(a, r)) == sorted(zip(*np.nonzero(scores >= needed[:, None])))
        assert (score == scores[a, r]).all()
