import random
import zlib

from dinelake.llm.toxicity import TOXIC_FROM, toxicity_scores, without_toxic
from tests.llm.helpers import documents

#: Harmless stand-ins for insults, made up for the test.
RUDE = ["blarg", "zonk", "frump", "snarf"]


def table(spark, n=900):
    rng = random.Random(6)
    words = ["the", "of", "and"] + ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(400)]
    texts, toxic = [], []
    for i in range(n):
        own = [rng.choice(words) for _ in range(rng.randint(5, 200))]
        toxic.append(int(i % 4 == 0))
        for _ in range(3 * toxic[-1]):
            own.insert(rng.randrange(len(own)), rng.choice(RUDE))
        texts.append(" ".join(own))
    labels = [(i, t) for i, t in enumerate(toxic, 1)] + [(None, 1), (5, None), (10**9, 1)]
    return texts, toxic, spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_accuracy(spark):
    texts, toxic, labels = table(spark)
    rows = toxicity_scores(documents(spark, texts), labels).collect()
    held = [(toxic[r["doc_id"] - 1], r["score"]) for r in rows if zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1]
    assert len(held) > 200 and sum((s >= TOXIC_FROM) == t for t, s in held) / len(held) > 0.97


def test_odd_texts_and_columns(spark):
    texts, _, labels = table(spark, 300)
    docs = documents(spark, [*texts, None, "", "the " * 200_000 + "zonk blarg frump", "the of and"])
    scores = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, labels).collect()}
    assert len(scores) == 304 and all(0 <= s <= 1 for s in scores.values()) and scores[301] == scores[302]
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns and {301, 302, 304} <= {r["doc_id"] for r in kept.collect()} and 303 not in {r["doc_id"] for r in kept.collect()}


def test_without_labels_nothing_is_toxic(spark):
    texts, _, labels = table(spark, 40)
    assert without_toxic(documents(spark, texts), labels.limit(0)).count() == 40
    assert without_toxic(documents(spark, texts).limit(0), labels).count() == 0
