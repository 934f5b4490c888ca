import math
import random
from hashlib import sha256

import numpy as np
import pytest

from dinelake.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, label int, planes string, cluster int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, None, "extra", -1) for i, v in rows], SCHEMA)


def plain_clusters(rows, clusters, rounds):
    """Made with whole Python numbers, one vector at a time."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())
    means = [kept[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, mean)), c) for c, mean in enumerate(means))

    for _ in range(rounds):
        members = [[] for _ in means]
        for v in kept.values():
            members[nearest(v)[1]].append(v)
        means = [[sum(column) // len(own) for column in zip(*own)] if own else mean for own, mean in zip(members, means)]
    return {i: nearest(v) for i, v in kept.items()}, means


def test_clusters_match_whole_number_arithmetic(spark):
    rng = random.Random(4)
    rows = [(i, [float(np.float32(rng.gauss(i % 5, 0.4) * (900 if i % 40 == 7 else 1))) for _ in range(64)]) for i in range(150)]
    rows += [(200 + i, rows[i][1]) for i in range(20)]
    rows += [(300, None), (301, []), (302, [1.0] * 63), (303, [1.0] * 63 + [None]), (304, [math.nan] * 64), (305, [math.inf] * 64), (306, [0.0] * 64), (307, [1.0] * 65)]
    found, means = centroids.clustered(vectors(spark, rows), clusters=12, rounds=3)
    want, plain_means = plain_clusters(rows, 12, 3)
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in found.collect()} == want
    assert means.tolist() == plain_means


def test_bit_planes_keep_numbers_and_dot_products():
    rng = np.random.default_rng(0)
    left, right = rng.integers(-70_000, 70_000, (20, 64)), rng.integers(-3, 3, (5, 64))
    assert (centroids.whole_numbers(centroids.bit_planes(left)) == left).all()
    assert (centroids.dot_products(centroids.bit_planes(left), centroids.bit_planes(right)) == left @ right.T).all()


def test_few_vectors_none_and_one_without_id(spark):
    rows = [(1, [0.5] * 64), (None, [0.25] * 64), (1, [0.5] * 64)]
    found, means = centroids.clustered(vectors(spark, rows), clusters=12, rounds=2)
    assert found.count() == 3 and len(means) == 2
    found, means = centroids.clustered(vectors(spark, rows).limit(0))
    assert found.count() == 0 and len(means) == 0


def test_numbers_too_large_for_exact_distances_are_refused(spark):
    with pytest.raises(Exception, match="scale the vectors down"):
        centroids.clustered(vectors(spark, [(1, [1e30] * 64)]))
