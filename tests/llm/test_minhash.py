import random
from itertools import combinations

import numpy as np
import pytest

from dinelake.llm import minhash
from tests.llm.helpers import by_id, documents

ODD = [None, "", " \t\n", "one", "One", "two words", "É é", "a b c d e", "A b c d e", "a b c d e a b c d e a b c d e", "x" * 300_000 + " y z", "w " * 50_000]


def plain_set(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def plain_groups(texts, percent):
    sets = {i: plain_set(text) for i, text in enumerate(texts, 1)}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return sets, group


def edited_copies(rng, lengths, copies, edits):
    """Made-up texts, each with copies in which some words differ."""
    texts = []
    for length in lengths:
        base = [f"w{rng.randrange(3000)}" for _ in range(length)]
        for _ in range(copies):
            words = base[:]
            for _ in range(rng.randint(0, edits)):
                words[rng.randrange(length)] = f"e{rng.randrange(9)}"
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("together", [4096, 8])
def test_groups_match_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(minhash, "TOGETHER", together)
    rng = random.Random(3)
    texts = ODD + edited_copies(rng, [12, 30, 60, 90, 200, 600, 900], 16, 5) + edited_copies(rng, [300], 40, 20)
    notice = " ".join(f"notice{i}" for i in range(40))
    texts += [f"{notice} {' '.join(f'own{i}x{j}' for j in range(30))}" for i in range(40)]
    rng.shuffle(texts)
    sets, groups = plain_groups(texts, 85)
    found = by_id(minhash.similar_documents(documents(spark, texts), percent=85))
    assert {i: row["n_shingles"] for i, row in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: row["component_id"] for i, row in found.items()} == groups
    assert len(ODD) + 40 < len(set(groups.values())) < len(texts) - 40  # some copies are linked, some are not


def test_common_values_of_sets():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 5000, n).astype(np.uint64)) for n in (1, 50, 3000, 4000)] * 2
    plain = [set(s.tolist()) for s in sets]
    assert minhash.common_counts(sets).tolist() == [[len(a & b) for b in plain] for a in plain]


def test_rows_without_id_with_a_repeated_id_and_without_rows(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", "q r s t u v"])
    docs = docs.union(docs.where("doc_id = 2")).replace(3, None, "doc_id")
    rows = sorted((str(r["doc_id"]), r["component_id"]) for r in minhash.similar_documents(docs).collect())
    assert rows == [("1", 1), ("2", 1), ("2", 1), ("None", None)]
    assert minhash.similar_documents(docs.limit(0)).count() == 0
