"""Hard negatives against a plain search over all rows (vectors made up for the tests)."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain_negatives(rows, every):
    known = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    found = []
    for anchor, vector, own in known:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, label) for i, v, label in known)
        alike = [(-s, i) for s, i, label in scored if label == own and i != anchor][:5]
        for score, positive in alike:
            hard = [(i, -s) for s, i, label in scored if label != own and 50 * score <= -100 * s <= 95 * score][:3]
            found += [(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("components,size,exact", [(5, 10, True), (200, 10_000, True), (3, 10**12, False)])
def test_packed_products_are_exact(components, size, exact):
    r = np.random.default_rng(components)
    a, b = r.integers(-size, size // 3, (7, components)), r.integers(-size // 2, size, (11, components))
    expected = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
    if exact:
        assert hard_negatives.packed_products(a, b).tolist() == expected
    else:  # products beyond 64 bits are never returned wrong
        with pytest.raises(OverflowError):
            hard_negatives.packed_products(a, b)


def test_wide_products_are_exact():
    a = np.array([[2**30, -(2**30)], [3, 5]])
    assert hard_negatives.packed_products(a, a).tolist() == [[2**61, -(2**31)], [-(2**31), 34]]


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", 40)  # several blocks of anchors
    r = random.Random(5)
    rows = [(i, [r.randrange(-20, 90) / 64 for _ in range(4)], r.randrange(3)) for i in range(400)]
    rows += [(i, rows[i % 9][1], r.randrange(3)) for i in range(400, 460)]  # many equal scores
    odd = [(500, None, 1), (510, [1.0, None, 1.0, 1.0], 1), (520, [math.nan] * 4, 1), (530, [math.inf] * 4, 1)]
    odd += [(540, [1.0] * 4, None)]
    table = spark.createDataFrame([(*row, "") for row in rows + odd], SCHEMA).repartition(5)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 10)


def test_few_rows(spark):
    one = spark.createDataFrame([(1, [1.0], 1, ""), (2, [], 1, ""), (3, [0.75, 0.5], 2, "")], SCHEMA)
    mine = hard_negatives.mine_hard_negatives
    assert mine(one, F.col("vec_id") == 1).count() == 0  # the only positive has a score of 0
    assert mine(one, F.lit(False)).count() == 0
    assert mine(one.limit(0), F.lit(True)).count() == 0
