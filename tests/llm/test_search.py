import math
import random
import re
from collections import Counter

import numpy as np

from dinelake.llm import search
from tests.llm.helpers import documents


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(texts, queries, k):
    """Every document scored for every query."""
    held = {i: Counter(terms(text)) for i, text in texts.items()}
    n_docs, total = sum(bool(c) for c in held.values()), sum(c.total() for c in held.values())
    df = Counter(term for c in held.values() for term in c)
    out = []
    for item, text in queries:
        scores = {}
        for i, count in held.items():
            for term in terms(text):
                if count[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                    length = 100 - 75 + (75 * count.total() * n_docs) // total
                    scores[i] = scores.get(i, 0) + weight * (1000000000 * count[term] // (1000 * count[term] + 8 * length))
        best = sorted((i for i in scores if scores[i] > 0), key=lambda i: (-scores[i], i))[:k]
        out += [(item, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    return out


def test_ranking_matches_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", 4)
    rng = random.Random(6)
    frequent = [f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(30_000)]
    texts = [" ".join(rng.choices(frequent, k=rng.choice([1, 5, 40, 200]))) for _ in range(600)]
    texts += [None, "", "?!", "É-É w1.W2", texts[0], texts[0], "w3 " * 60_000]
    queries = [(i, " ".join(rng.choices(frequent, k=rng.randint(1, 12)))) for i in range(20)]
    queries += [(30, None), (31, ""), (32, "unheard of"), (33, "W1 w1 w1 é")]
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    docs = documents(spark, texts)
    found = search.ranked(docs.repartition(5), asked, k=10).collect()
    assert sorted(map(tuple, found)) == sorted(plain_ranking(dict(enumerate(texts, 1)), queries, 10))
    assert search.ranked(docs.limit(0), asked).count() == 0 == search.ranked(docs, asked.limit(0)).count()


def test_repeated_and_missing_ids(spark):
    docs = documents(spark, ["red fish", "blue fish", "red red fish", "other"]).replace({3: 1}, subset="doc_id").replace(2, None, "doc_id")
    rows = search.ranked(docs, spark.createDataFrame([("q", "red")], "item_id string, text string")).collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in rows] == [("q", 1, 1), ("q", 2, 1)]


def test_blocks_that_cannot_matter_stay_compressed():
    def postings(docs, times, weight):
        cuts = range(0, len(docs), search.BLOCK)
        blocks = [(docs[i : i + search.BLOCK], times[i : i + search.BLOCK]) for i in cuts]
        data = [search.compress(np.stack([np.diff(d, prepend=d[:1]), t, 0 * t + 50])) for d, t in blocks]
        return search.Postings([{"last": d[-1], "most": t.max(), "shortest": 50, "data": x} for (d, t), x in zip(blocks, data)], weight, (1000, 50_000))

    rare = postings(np.arange(3, 10_000, 500), np.repeat([2, 9], [15, 5]), 6000)
    common = postings(np.arange(10_000), np.repeat([1, 9], 5000), 1800)
    docs, scores = search.best_documents([(common, 1), (rare, 1)], 5)
    assert docs.tolist() == list(range(7503, 10_000, 500)) and len(set(scores.tolist())) == 1
    assert 0 < len(common.open) <= 10 < len(common.data)
