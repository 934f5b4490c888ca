"""Ranked search for many queries over all documents, by block-max MaxScore.

The documents are cut into shards.  A shard lists the documents of each term in compressed
blocks and notes the most that a document of each block can score.  Once a query has enough
good documents, the terms whose bounds cannot lift a document into the best ones together are
no longer searched for new documents: they only add to documents found by other terms, and
only where the bound of the block leaves a chance.  Other blocks stay compressed.  The best
documents of all shards are merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinelake.llm.common import bit_filter, cut_lineage, in_filter, map_texts, plain_words, read_table, slices, utf8_texts
from dinelake.llm.contamination import word_codes

#: Documents in a block, bytes of text in a shard, and queries answered together.
BLOCK, SHARD_BYTES, QUERIES = 128, 32 << 20, 512
INDEX = "shard long, term long, documents long, words long, blocks array<struct<last: bigint, most: bigint, shortest: bigint, data: binary>>"
BLOCKS = pa.list_(pa.struct([("last", pa.int64()), ("most", pa.int64()), ("shortest", pa.int64()), ("data", pa.binary())]))


def compress(columns: np.ndarray) -> bytes:
    """A few rows of numbers from 0, each in as few bytes a number as its largest needs."""
    kinds = [np.min_scalar_type(int(row.max())) for row in columns]
    return bytes(kind.itemsize for kind in kinds) + b"".join(row.astype(kind).tobytes() for kind, row in zip(kinds, columns))


def decompress(data: bytes, rows: int = 3) -> list[np.ndarray]:
    size, start, out = (len(data) - rows) // sum(data[:rows]), rows, []
    for width in data[:rows]:
        out.append(np.frombuffer(data, f"<u{width}", size, start).astype(np.int64))
        start += width * size
    return out


def shard_lists(ids: np.ndarray, texts: list[bytes], known: np.ndarray) -> Iterator[tuple[int, int, int, list[dict]]]:
    """The terms of some documents: term, documents that hold it, words and blocks.

    The first row has term 0 and tells how many documents have words, and how many words.
    """
    split = [plain_words(text) for text in texts]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    yield 0, np.count_nonzero(lengths), lengths.sum(), []
    codes = word_codes([word for words in split for word in words])
    asked = in_filter(known, codes)
    codes, place = codes[asked], np.repeat(np.arange(len(split)), lengths)[asked]
    order = np.lexsort((place, codes))
    codes, place = codes[order], place[order]
    first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]).astype(bool) | np.diff(place, prepend=-1).astype(bool))
    times = np.diff(first, append=len(codes))
    codes, docs, long = codes[first], ids[place[first]], lengths[place[first]]
    terms, starts, counts = np.unique(codes, return_index=True, return_counts=True)
    for term, start, count in zip(terms.view(np.int64), starts.tolist(), counts.tolist()):
        blocks = []
        for i in range(start, start + count, BLOCK):
            own = slice(i, min(i + BLOCK, start + count))
            data = compress(np.stack([np.diff(docs[own], prepend=docs[i]), times[own], long[own]]))
            blocks.append({"last": docs[own][-1], "most": times[own].max(), "shortest": long[own].min(), "data": data})
        yield term, count, 0, blocks


def indexed(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The lists of all shards for the terms in ``terms`` (and few others), stored.

    Documents with a repeated doc_id go to different shards.
    """
    known = docs.sparkSession.sparkContext.broadcast(bit_filter(terms, "term"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, SHARD_BYTES):
                ids, texts, left = part.column("doc_id").to_numpy(), utf8_texts(part), np.arange(part.num_rows)
                while len(left):
                    _, own = np.unique(ids[left], return_index=True)
                    rows = [*zip(*shard_lists(ids[left[own]], [texts[i] for i in left[own]], known.value))]
                    left, shard = np.delete(left, own), shard + 1
                    columns = [pa.array(np.array(column, np.int64)) for column in ([shard] * len(rows[0]), *rows[:3])]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(rows[3], BLOCKS)], ["shard", "term", "documents", "words", "blocks"])

    return cut_lineage(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX))


class Postings:
    """The documents of one term in a shard, by blocks that are decompressed when they are needed."""

    def __init__(self, blocks: list[dict], weight: int, mean: tuple[int, int]):
        self.last = np.array([b["last"] for b in blocks])
        self.data = [b["data"] for b in blocks]
        self.weight, self.mean = weight, mean
        self.bounds = self.score(np.array([b["most"] for b in blocks]), np.array([b["shortest"] for b in blocks]))
        self.bound = int(self.bounds.max())
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def score(self, times: np.ndarray, words: np.ndarray) -> np.ndarray:
        """What a term adds to a document of so many words that holds it so many times."""
        documents, total = self.mean
        length = 100 - 75 + 75 * words * documents // total
        return self.weight * (1_000_000_000 * times // (1000 * times + 8 * length))

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        if i not in self.open:
            gaps, times, words = decompress(self.data[i])
            self.open[i] = self.last[i] - gaps.sum() + np.cumsum(gaps), self.score(times, words)
        return self.open[i]

    def blocks(self, some) -> tuple[np.ndarray, np.ndarray]:
        docs, scores = zip(*map(self.block, some))
        return np.concatenate(docs), np.concatenate(scores)


def best_documents(lists: list[tuple[Postings, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest scores and all that tie with the last of them.

    ``lists`` has the documents of each term and how often the query holds it.
    """
    lists = sorted(lists, key=lambda x: -x[0].bound * x[1])
    rest = np.cumsum([0, *(p.bound * times for p, times in reversed(lists))])[::-1]  # most that this list and all later ones add
    docs, scores, least, i = np.zeros(0, np.int64), np.zeros(0, np.int64), 1, 0
    while i < len(lists) and rest[i] >= least:
        own, more = lists[i][0].blocks(range(len(lists[i][0].data)))
        docs, to = np.unique(np.concatenate([docs, own]), return_inverse=True)
        added = np.zeros(len(docs), np.int64)
        np.add.at(added, to, np.concatenate([scores, more * lists[i][1]]))
        scores, least, i = added, _kth(added, k, least), i + 1
    for j in range(i, len(lists)):
        postings, times = lists[j]
        at = np.searchsorted(postings.last, docs)
        bounds = np.append(postings.bounds, 0)[at] * times
        left = scores + bounds + rest[j + 1] >= least
        docs, scores, at = docs[left], scores[left], at[left]
        needed = np.unique(at[at < len(postings.last)])
        if len(needed):
            own, more = postings.blocks(needed)
            place = np.minimum(np.searchsorted(own, docs), len(own) - 1)
            scores = scores + np.where(own[place] == docs, more[place], 0) * times
            least = _kth(scores, k, least)
    left = scores >= least
    return docs[left], scores[left]


def _kth(scores: np.ndarray, k: int, least: int) -> int:
    return max(least, int(np.partition(scores, -k)[-k])) if len(scores) >= k else least


def ranked(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) that match each query (item_id, text) best.

    A term is a run of letters, digits and characters beyond ASCII, with A-Z in lower case.  Its
    weight falls with the share of documents that hold it; within a document its count
    saturates, sooner in a short text.  Returns item_id, rank (from 1), doc_id and score; equal
    scores are ranked by doc_id, and a document without any of the terms is never listed.  Null
    and empty texts have no terms; a query without terms has no rows.  Repeated queries count
    once, different texts with the same item_id together.  Documents without a doc_id are left
    out, and rows that repeat one are ranked on their own.
    """
    kind = dict(queries.dtypes)["item_id"]
    texts = queries.select("item_id", "text").distinct()
    codes = map_texts(texts, lambda own: {"terms": pa.array([word_codes(plain_words(t)).view(np.int64) for t in own], pa.list_(pa.int64()))}, "terms array<long>", ["item_id"])
    terms = cut_lineage(codes.select("item_id", F.explode("terms").alias("term")).groupBy("item_id", "term").agg(F.count("*").alias("times")))
    index = indexed(docs, terms)
    documents, words = index.where("term = 0").agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    parts = -(-terms.select("item_id").distinct().count() // QUERIES)
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.sum("documents") + 1)))
    weights = index.where("term <> 0").groupBy("term").agg(weight.alias("weight"))
    uses = terms.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(max(parts, 1))).alias("part"), "term").agg(F.collect_list(F.struct("item_id", "times")).alias("uses"))

    def search(table: pa.Table) -> pa.Table:
        asked = defaultdict(list)
        for row in table.to_pylist():
            postings = Postings(row["blocks"], row["weight"], (documents, words))
            for use in row["uses"]:
                asked[use["item_id"]].append((postings, use["times"]))
        found = [(item, *best_documents(lists, k)) for item, lists in asked.items()]
        items = [item for item, own, _ in found for _ in own]
        own, scores = (np.concatenate([x[i] for x in found]) for i in (1, 2))
        return pa.table({"item_id": pa.array(items, table.schema.field("uses").type.value_type.field("item_id").type), "doc_id": own, "score": scores})

    found = index.join(uses.join(weights, "term"), "term").select("shard", "part", "blocks", "weight", "uses")
    best = found.groupBy("shard", "part").applyInArrow(search, f"item_id {kind}, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), k=10)
