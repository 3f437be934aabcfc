"""Similar cars against a brute-force ranking, with ties, equal prices and one model that holds most listings."""

import random

from adstream.operators.similar import similar_listings
from adstream.sources.schemas import STORED_LISTING


def test_same_as_brute_force(spark):
    chance = random.Random(5)
    rows = [(f"c{n:03}", "rare" if n % 9 == 0 else "common", "make", None, None, str(chance.randrange(1, 60)), None)
            for n in range(400)]
    rows += [("x1", "alone", "make", None, None, "5", None), ("x2", "common", None, None, None, "5", None),
             ("x3", "common", "make", None, None, "negotiable", None), (None, "common", "make", None, None, "5", None)]
    priced = [(r[0], r[1], int(r[5])) for r in rows if r[0] and r[2] and r[5].isdigit()]
    expected = []
    for code, model, price in priced:
        others = sorted((abs(p - price), c, p - price) for c, m, p in priced if m == model and c != code)
        expected += [(code, rank + 1, c, difference) for rank, (_, c, difference) in enumerate(others[:5])]
    found = similar_listings(spark.createDataFrame(rows + rows[:20], STORED_LISTING), block=8)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
