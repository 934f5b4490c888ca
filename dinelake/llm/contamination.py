"""Benchmark passages in training documents, found by winnowed fingerprints.

Of every few neighbouring word sequences the one with the smallest hash is a fingerprint.
A passage that a document shares with a benchmark item is long enough to hold the same
fingerprint on both sides, so joining the fingerprints finds every such passage; the words
around each hit then show how far it reaches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelake.llm.common import bit_filter, cut_lineage, in_filter, map_texts, packed, plain_words, read_table, unpacked

#: Words in a fingerprinted sequence, of the ``span`` words that a shared passage has at least.
GRAM_WORDS = 8
HIT = "array<struct<gram: bigint, at: bigint, before: array<binary>, words: array<binary>, after: array<binary>>>"
HIT_TYPE = pa.list_(pa.struct([("gram", pa.int64()), ("at", pa.int64()), ("before", pa.list_(pa.binary())), ("words", pa.list_(pa.binary())), ("after", pa.list_(pa.binary()))]))


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every sequence of ``size`` word codes."""
    total = max(len(codes) - size + 1, 0)
    mixed = np.full(total, size, np.uint64)
    for i in range(size if total else 0):
        mixed = (mixed ^ codes[i : i + total]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def winnowed(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the smallest hash of some ``window`` neighbours; all of them on ties."""
    total = len(hashes) - window + 1
    if total < 1:
        return np.zeros(0, np.int64)
    views = [hashes[i : i + total] for i in range(window)]
    least, chosen = np.minimum.reduce(views), np.zeros(len(hashes), bool)
    for i, view in enumerate(views):
        chosen[i : i + total] |= view == least
    return np.flatnonzero(chosen)


def fingerprints(words: list[bytes], size: int, span: int, known: np.ndarray | None = None, codes: np.ndarray | None = None) -> list[dict]:
    """The winnowed sequences of ``size`` words, with the words that a passage of ``span`` may add.

    ``known`` is a filter of the fingerprints on the other side.
    """
    codes = word_codes(words) if codes is None else codes
    hashes = gram_hashes(codes, size)
    at = winnowed(hashes, span - size + 1)
    if known is not None:
        at = at[in_filter(known, hashes[at])]
    more = span - size
    return [
        {"gram": int(hashes[i].view(np.int64)), "at": int(i), "before": words[max(i - more, 0) : i][::-1], "words": words[i : i + size], "after": words[i + size : i + span]}
        for i in at
    ]


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _common(first: str, second: str) -> Column:
    """Number of leading words that two lists share."""
    same = F.zip_with(first, second, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)).cast("long")


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """How much of each document stands in ``benchmark`` (item_id, text).

    A passage is ``span`` consecutive words of an item, or all words of a shorter item.
    Returns doc_id, n_words, n_hit (words inside a passage) and item_ids (items with a
    passage here, as sorted texts), one row for each input row.  A null or empty text has no
    words.  Items without an item_id count for n_hit but are not listed.
    """
    size = min(GRAM_WORDS, span)
    items = cut_lineage(map_texts(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text"), lambda texts: _item_hits(texts, size, span), f"hits {HIT}, need long", ["item_id"]))
    items = items.select("item_id", "need", F.explode("hits").alias("item")).distinct()
    context = items.sparkSession.sparkContext
    known = context.broadcast(bit_filter(items.select("item.gram"), "gram"))
    short = sorted(r["need"] for r in items.where(F.col("need") < span).select("need").distinct().collect())  # fewer than ``span``

    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        totals, hits = [], []
        for text in texts:
            words = plain_words(text)
            codes = word_codes(words)
            totals.append(len(words))
            found = fingerprints(words, size, span, known.value, codes)
            for need in short:
                found += fingerprints(words, need, need, known.value, codes)
            hits.append(found)
        return {"n_words": pa.array(totals, pa.int64()), "hits": pa.array(hits, HIT_TYPE)}

    rows = cut_lineage(map_texts(docs, work, f"n_words long, hits {HIT}", ["doc_id"])).withColumn("row", F.monotonically_increasing_id())
    pairs = rows.select("row", F.explode("hits").alias("doc")).withColumn("gram", F.col("doc.gram")).join(items.withColumn("gram", F.col("item.gram")), "gram")
    reach = pairs.where("doc.words = item.words").select(
        "row", "item_id", "need", F.col("doc.at").alias("at"), F.size("doc.words").alias("size"),
        _common("doc.before", "item.before").alias("left"), _common("doc.after", "item.after").alias("right"),
    ).where("left + size + right >= need")
    found = reach.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct((F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("size") + F.col("right")).alias("end")))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda done, x: F.struct((done["n"] + F.greatest(x["end"] - F.greatest(x["start"], done["end"]), F.lit(0))).alias("n"), F.greatest(done["end"], x["end"]).alias("end")),
    )["n"]
    return rows.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )


def _item_hits(texts: list[bytes], size: int, span: int) -> dict[str, pa.Array]:
    words = [plain_words(text) for text in texts]
    hits = [fingerprints(w, size, span) if len(w) >= span else fingerprints(w, len(w), len(w)) if w else [] for w in words]
    return {"hits": pa.array(hits, HIT_TYPE), "need": pa.array([min(len(w), span) for w in words], pa.int64())}


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark.  Rows without a doc_id stay."""
    dropped = contamination(docs, benchmark).where("n_hit > 0").select("doc_id").distinct()
    return unpacked(packed(docs).join(dropped, "doc_id", "left_anti"), docs.columns)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and a digest of the items found."""
    found = contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), span=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
