"""Merchant search against scoring every merchant, with the rows that search jobs show."""

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from dinelake.operators import text_index


def plain_search(queries, docs, k):
    count = lambda text: Counter(text[i : i + 2] for i in range(len(text) - 1))
    length = lambda c: sum(n * n for n in c.values()) ** 0.5
    held = {i: count(text) for i, text in docs}
    rows = []
    for request, text in queries:
        own = count(text)
        score = {i: sum(n * c[b] for b, n in own.items()) / (length(own) * length(c)) if own and c else 0.0 for i, c in held.items()}
        best = sorted(score, key=lambda i: (-round(score[i], 12), i))[:k]
        rows += [(request, rank, i, float(Decimal(repr(score[i])).quantize(Decimal("0.0001"), ROUND_HALF_UP))) for rank, i in enumerate(best, 1)]
    return rows


def test_lists_that_everybody_is_in_find_nobody_new():
    shared = text_index.Holders(np.arange(5000), np.full(5000, 0.1))
    rare = text_index.Holders(np.arange(7, 5000, 500), np.full(10, 0.8))
    texts, seen = text_index.best_texts([(shared, 0.5), (rare, 0.5)], 5)
    assert texts.tolist() == list(range(7, 5000, 500)) and seen == 10
