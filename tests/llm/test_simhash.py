import random
import re

import numpy as np
import xxhash

from dinelake.llm import simhash
from dinelake.llm.components import smallest_reachable
from tests.llm.helpers import by_id, documents

ODD = [None, "", " \t\n", "one", "One", "two words", "É é", "a b c", "a b c a b c a b c", "x" * 300_000 + " y z", "w " * 50_000]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= radius)
        if all(group[i] == group[j] for i in prints for j in prints if (prints[i] ^ prints[j]).bit_count() <= radius):
            return group


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    base = [[rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(220)] for _ in range(6)]
    texts = ODD[:]
    for words in base:
        texts.append(" ".join(words))
        for _ in range(12):
            words = words[:]
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    found = by_id(simhash.near_duplicates(documents(spark, texts)))
    prints = {i: plain_fingerprint(text) for i, text in enumerate(texts, 1)}
    assert {i: row["fingerprint"] for i, row in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    groups = plain_components(prints, 3)
    assert {i: row["component_id"] for i, row in found.items()} == groups
    assert 6 < len(set(groups.values())) < len(texts) - 20


def test_pairs_of_bit_slices_match_popcounts():
    rng = np.random.default_rng(1)
    for radius in (0, 1, 3, 4, 6):
        groups = np.sort(rng.integers(0, 9, 700))
        prints = np.uint64(0xF0F0_1234_5678_9ABC) ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (4, 700)).astype(np.uint64))
        near = {(int(a), int(b)) for left, right in simhash.near_pairs(prints, groups, radius) for a, b in zip(left, right)}
        assert near == {(i, j) for j in range(700) for i in range(j) if groups[i] == groups[j] and (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}


def test_large_groups_are_filed_again_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE_GROUP", 5)
    rng = random.Random(2)
    prints = {i: sum(1 << b for b in rng.sample(range(64), 2 + i % 3)) for i in range(150)}
    df = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in prints.items()], "node long, fingerprint long")
    found = {r["node"]: r["component"] for r in smallest_reachable(simhash.near_links(df, 3)).collect()}
    assert {i: found.get(i, i) for i in prints} == plain_components(prints, 3)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["same text here now", "other words entirely different", "Same text here now", None, ""])
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 4]
    assert simhash.one_of_each_group(docs.limit(0)).count() == 0


def test_rows_without_id_or_with_a_repeated_id(spark):
    docs = documents(spark, ["a b c d", "a b c d", "q r s t"])
    docs = docs.union(docs.where("doc_id = 2")).replace(3, None, "doc_id")
    rows = sorted((str(r["doc_id"]), r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert rows == [("1", 1), ("2", 1), ("2", 1), ("None", None)]
    assert simhash.one_of_each_group(docs).count() == 2


def test_components_of_long_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1500)] + [(1499, 3)]
    found = smallest_reachable(spark.createDataFrame([*path, *star, (5, 5)], "a long, b long")).collect()
    want = {i: 100 for i in range(101, 161)} | {i: 3 for i in [7, *range(1000, 1500)]}
    assert {r["node"]: r["component"] for r in found} == want
