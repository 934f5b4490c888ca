"""Nearest rows of a sparse matrix against all pairs, with most rows in one busy column."""

import random
import time
import tracemalloc

import numpy as np
import pytest
from dinelake.operators import recommend as R


@pytest.fixture(scope="module")
def cells():
    draw = random.Random(5)
    rows = {(a, "everybody"): float(draw.randint(1, 3)) for a in range(70)}
    rows |= {(draw.randrange(80), f"f{draw.randrange(25)}"): float(draw.randint(1, 4)) for _ in range(120)}
    return rows | {(80, "alone"): 1.0}


def all_pairs(cells, k):
    vectors = {}
    for (a, feature), weight in cells.items():
        vectors.setdefault(a, {})[feature] = weight
    length = {a: sum(w * w for w in v.values()) ** 0.5 for a, v in vectors.items()}
    near = {}
    for a, own in vectors.items():
        found = [(round(sum(w * v.get(f, 0) for f, w in own.items()) / length[a] / length[b], 9), b) for b, v in vectors.items() if b != a]
        near[a] = [(b, s) for s, b in sorted(found, reverse=True) if s > 0][:k]
    return near


def test_similar_merchants(spark):
    matrix = spark.createDataFrame([("u1", "m1", 1.0), ("u1", "m2", 1.0), ("u1", "m3", 1.0), ("u2", "m1", 1.0), ("u2", "m4", 2.0), ("u3", "m5", 1.0)],
                                   "user_id string, merchant_id string, weight double")
    merchants = spark.createDataFrame([(f"m{i}", f"name {i}") for i in (1, 2, 3, 5)], "merchant_id string, merchant_name string")
    rows = {(r.merchant_id, r["rank"]): (r.similar_id, r.similar_name, r.similarity) for r in R.similar_merchants(matrix, merchants).collect()}
    half = round(0.5 ** 0.5, 9)
    assert rows == {
        ("m1", 1): ("m2", "name 2", half), ("m1", 2): ("m3", "name 3", half),
        ("m2", 1): ("m3", "name 3", 1.0), ("m2", 2): ("m1", "name 1", half),
        ("m3", 1): ("m2", "name 2", 1.0), ("m3", 2): ("m1", "name 1", half)}


def test_backtest_counts_later_merchants(spark):
    pairs = "user_id string, merchant_id string"
    frame = lambda rows: spark.createDataFrame(rows, pairs)
    training = frame([("u1", "m1"), ("u2", "m2"), ("u3", "m3")])
    later = frame([("u1", "m2"), ("u1", "m2"), ("u1", "m1"), ("u2", "m9"), ("new", "m1")])
    popular = spark.createDataFrame([("m1",), ("m2",)], "merchant_id string")
    rows = {r.strategy: tuple(r)[1:] for r in R.backtest(frame([("u1", "m2"), ("u1", "m3"), ("u3", "m2")]), popular, training, later).collect()}
    assert rows == {"collaborative": (2, 2, 2, 1, 1, 0.5, 0.5, 0.5), "popular": (2, 2, 4, 1, 1, 0.25, 0.5, 0.5)}
    nothing = R.backtest(frame([]), popular, training, frame([])).collect()
    assert [tuple(r)[1:] for r in nothing] == [(0, 0, 0, 0, 0, None, None, None)] * 2
