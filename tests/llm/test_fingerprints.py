import random

from pyspark.sql import functions as F

from dinelake.llm import fingerprints as f
from tests.llm.helpers import by_id, documents


def test_next_documents_and_edits(spark):
    rng = random.Random(3)
    texts = [None, "", "é", "ab", "😀bc", *("".join(rng.choice("xyé\n") for _ in range(rng.randint(0, 40))) for _ in range(200)), "long " * 50_000]
    docs = documents(spark, texts, first_id=-5).repartition(7)
    own = [text or "" for text in texts]
    after = own[1:] + own[:1]
    for size in (1, 3, 50, 1000):
        rows = f.followed_by_next(docs, rows_per_block=size).collect()
        assert {r["doc_id"]: (r["text"], r["next_text"]) for r in rows} == {i - 5: pair for i, pair in enumerate(zip(own, after))} and len(rows) == len(texts)
    edited = {i: r["edited_text"] for i, r in by_id(f.edited_fingerprints(docs)).items()}
    assert edited == {i - 5: a[: len(a) - len(a) // 2] + b[: len(a) // 2] for i, (a, b) in enumerate(zip(own, after))}


def test_one_row_none_and_rows_without_id(spark):
    assert [r["next_text"] for r in f.followed_by_next(documents(spark, ["only"])).collect()] == ["only"]
    assert f.edited_fingerprints(documents(spark, ["a"]).limit(0)).count() == 0
    docs = documents(spark, ["a", "b", "c"]).replace(2, None, "doc_id")
    docs = docs.union(docs)
    assert f.followed_by_next(docs, rows_per_block=1).where("next_text is not null").count() == 6


def test_paragraphs_can_be_reordered_added_and_deleted(spark):
    rows = spark.createDataFrame([("a\nb\nc\nb", "b\nb\na\nc", "a\nb\nc", "b")], "ta string, tb string, tc string, td string")
    for c in "abcd":
        rows = f.with_fingerprint(rows, f"t{c}", c)
    row = rows.select("*", f.added(F.col("c"), F.col("d")).alias("more"), f.added(F.col("a"), F.col("d"), -1).alias("less")).first()
    assert row["a"] == row["b"] == row["more"] and row["less"] == row["c"] != row["a"]


def test_likeness_follows_the_shared_paragraphs(spark):
    rng = random.Random(5)
    texts = ["\n".join(str(rng.random()) for _ in range(20)) for _ in range(200)]
    rows = f.edited_fingerprints(documents(spark, texts)).agg(F.avg("near_edited"), F.avg("near_next")).first()
    assert 0.4 < rows[0] < 0.6 and rows[1] < 0.15
    same = f.edited_fingerprints(documents(spark, ["x\ny\nz"] * 3)).collect()
    assert {r["near_next"] for r in same} == {1.0} and len({r["fingerprint"] for r in same}) == 1
