import random
import re

import numpy as np

from dinelake.llm import contamination as c
from tests.llm.helpers import documents


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(texts, items, span=10):
    out = {}
    for i, text in enumerate(texts, 1):
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            size = min(span, len(w))
            passages = {tuple(w[j : j + size]) for j in range(len(w) - size + 1)} if w else set()
            for j in range(len(own) - size + 1):
                if tuple(own[j : j + size]) in passages:
                    hit |= set(range(j, j + size))
                    found.add(item_id)
        out[i] = (len(own), len(hit), sorted(str(x) for x in found if x is not None))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["Ab", "cé", "d3", "x", "É", "zz"])
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(word() for _ in range(n))
    items = [(i, text(rng.randint(9, 40))) for i in range(20)] + [(20, "only five words in here"), (21, ""), (22, None), (3, text(12)), (10, "Zebra"), (None, text(30)), (23, "a b " * 9)]
    texts = [None, "", "!?", "zebra", "a b a b a b a b a b a b a", text(30_000)]
    for _ in range(60):
        own = [text(rng.randint(0, 30)) for _ in range(3)]
        own.insert(1, " ".join((items[rng.randrange(20)][1]).split()[rng.randint(0, 3) : rng.randint(8, 30)]))
        texts.append(" ".join(own))
    texts.append("so Only FIVE words, in here!")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in c.contamination(documents(spark, texts), benchmark).collect()}
    want = plain(texts, items)
    assert found == want
    assert 10 < sum(n > 0 for _, n, _ in want.values()) < len(texts) - 4


def test_every_long_enough_passage_shares_a_fingerprint():
    rng = np.random.default_rng(3)
    for _ in range(300):
        shared = rng.integers(0, 3, 10).astype(np.uint64)
        hashes = []
        for _ in range(2):
            codes = np.concatenate([rng.integers(0, 3, rng.integers(0, 9)).astype(np.uint64), shared, rng.integers(0, 3, 5).astype(np.uint64)])
            grams = c.gram_hashes(codes, 8)
            hashes.append(set(grams[c.winnowed(grams, 3)].tolist()))
        assert hashes[0] & hashes[1] & set(c.gram_hashes(shared, 8).tolist())


def test_contaminated_documents_go(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = documents(spark, [passage, "clean text", f"before {passage.upper()} after", None])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = c.without_benchmark_passages(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 4]
    assert c.without_benchmark_passages(docs, benchmark.limit(0)).count() == 4
    assert c.without_benchmark_passages(docs.limit(0), benchmark).count() == 0
