import corpus_pipeline
from tests.llm.helpers import documents

CLEAN = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(5)]


def test_stages_follow_each_other(spark, tmp_path):
    passage = " ".join(f"question{i}" for i in range(15))
    notice = "this notice stands in very many documents"
    texts = [*(f"{text}\n{notice}" for text in CLEAN), CLEAN[0], f"intro {passage}", None, ""]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 8}  # 6 repeats 1 without its notice, 7 holds the passage, 9 is as empty as 8
    assert all(r["lossless"] for r in rows.values()) and rows[5]["n_pieces"] > rows[1]["n_pieces"]
