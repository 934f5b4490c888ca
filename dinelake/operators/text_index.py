"""An inverted index over short texts that finds the nearest ones by cosine without scoring them all.

Texts are rows of unit length over features such as character pairs.  The index lists, for each
feature and part of the texts, who holds it and the most that anyone in each block holds.  A
query reads whole lists only as long as they can still bring a new text into its ``k`` best.
The lists after that, such as those of characters that every text shares, only add to texts
already found, and only in blocks whose most could lift one of them far enough.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts in a part of the index and queries asked together, as powers of 2; texts in a block of a list.
PART_BITS, ASKED_BITS, BLOCK = 18, 9, 256
#: What rounding may take from a cosine.
SLACK = 1e-9


class Holders:
    """The texts that hold one feature, by number, and how much."""

    def __init__(self, texts: np.ndarray, weights: np.ndarray):
        order = np.argsort(texts)
        self.texts, self.weights = texts[order], weights[order]
        self.peaks = np.maximum.reduceat(self.weights, np.arange(0, len(texts), BLOCK))
        self.peak = self.peaks.max()

    def place(self, texts: np.ndarray) -> np.ndarray:
        return np.minimum(np.searchsorted(self.texts, texts), len(self.texts) - 1)


def best_texts(lists: list[tuple[Holders, float]], k: int) -> tuple[np.ndarray, int]:
    """The texts that may be among the ``k`` nearest, ties included, and how many were looked at."""
    lists = sorted(lists, key=lambda x: -x[0].peak * x[1])
    rest = np.append(np.cumsum([held.peak * weight for held, weight in lists[::-1]])[::-1], 0.0)
    texts, scores, bar, i = np.zeros(0, np.int64), np.zeros(0), 0.0, 0
    while i < len(lists) and rest[i] >= bar - SLACK:
        held, weight = lists[i]
        texts, to = np.unique(np.concatenate([texts, held.texts]), return_inverse=True)
        scores = np.bincount(to, np.concatenate([scores, held.weights * weight]))
        bar, i = _kth(scores, k, bar), i + 1
    seen = len(texts)
    for j in range(i, len(lists)):
        held, weight = lists[j]
        place = held.place(texts)
        able = scores + held.peaks[place // BLOCK] * weight + rest[j + 1] >= bar - SLACK
        texts, scores, place = texts[able], scores[able], place[able]
        scores = scores + np.where(held.texts[place] == texts, held.weights[place] * weight, 0.0)
        bar = _kth(scores, k, bar)
    return texts[scores >= bar - SLACK], seen


def _kth(scores: np.ndarray, k: int, bar: float) -> float:
    return max(bar, float(np.partition(scores, -k)[-k])) if len(scores) >= k else bar


def candidates(queries: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """``(query, text)``: for each query the texts that may be its ``k`` nearest, few more than ``k``.

    Both frames have a number (``query``, ``text``), ``feature`` and ``weight``, the share of the
    feature in a vector of length 1.  Texts that share nothing with a query are not listed.
    """
    uses = queries.groupBy("feature", F.shiftright("query", ASKED_BITS).alias("block")).agg(
        F.collect_list(F.struct("query", "weight")).alias("uses"))
    held = texts.groupBy("feature", F.shiftright("text", PART_BITS).alias("part")).agg(
        F.collect_list("text").alias("texts"), F.collect_list("weight").alias("weights"))

    def search(table: pa.Table) -> pa.Table:
        asked = defaultdict(list)
        for i, uses in enumerate(table["uses"].to_pylist()):
            holders = Holders(*(table[name][i].values.to_numpy() for name in ("texts", "weights")))
            for use in uses:
                asked[use["query"]].append((holders, use["weight"]))
        found = [(query, best_texts(lists, k)[0]) for query, lists in asked.items()]
        return pa.table({"query": np.repeat([query for query, _ in found], [len(own) for _, own in found]), "text": np.concatenate([own for _, own in found])})

    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # little data, much work: not to be put together
    met = uses.join(held, "feature").select("block", "part", "uses", "texts", "weights").repartition(tasks, "block", "part")
    return met.groupBy("block", "part").applyInArrow(search, "query long, text long")
