import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dinelake.llm.sharding import jump_shard, shard_documents
from tests.llm.helpers import documents


@pytest.mark.parametrize("shards", [1, 2, 8, 100])
def test_appended_shards_only_take_rows_into_themselves(spark, shards):
    rows = spark.range(20_000).select(jump_shard(F.col("id"), shards).alias("old"), jump_shard(F.col("id"), shards + 1).alias("new"))
    counts = {(r["old"], r["new"]): r["count"] for r in rows.groupBy("old", "new").count().collect()}
    assert all(old == new or new == shards for old, new in counts)
    sizes = Counter()
    for (old, _), n in counts.items():
        sizes[old] += n
    assert set(sizes) == set(range(shards)) and max(sizes.values()) < 1.5 * 20_000 / shards
    moved = sum(n for (_, new), n in counts.items() if new == shards)
    assert 0.6 < moved * (shards + 1) / 20_000 < 1.4


def test_slots_are_gapless_and_sizes_exact(spark):
    texts = [None, "", "é", "same", "same", *(f"text {i}" for i in range(300))]
    docs = documents(spark, texts)
    docs = docs.union(docs.limit(2)).replace(9, None, "doc_id")
    rows = shard_documents(docs, 8, blocks=4).collect()
    assert len(rows) == len(texts) + 2
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    third = next(r for r in rows if r["doc_id"] == 3)
    assert (third["size"], third["text_crc32"]) == (3, zlib.crc32("é".encode()))
    assert {r["size"] for r in rows if r["doc_id"] in (1, 2)} == {1}
    assert shard_documents(docs.limit(0), 8).count() == 0


def test_no_python_runs(spark):
    plan = shard_documents(documents(spark, ["a"]), 8)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
