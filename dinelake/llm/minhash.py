"""Near-duplicate documents by bottom-k sketches of their word shingles.

A sketch keeps the smallest hashes of a document's shingles.  Similar documents share many of
the hashes that they keep, so an inverted list for each kept hash brings them together.  Within
a list, the union of two sketches estimates how similar two documents are; those that may be
similar enough are then compared by all their shingles.

Two choices keep the lists short.  Each document is listed only under as many of its kept
hashes as are needed to meet every similar document, the rarest first, so that a passage which
very many documents share makes no list that is not needed.  And of all lists with the same
documents one is kept.  A list that is still long is compared in blocks, by many tasks.
"""

from __future__ import annotations

from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelake.llm.common import bit_filter, cut_lineage, in_filter, map_texts, read_table, slices, utf8_texts
from dinelake.llm.components import smallest_reachable
from dinelake.llm.contamination import gram_hashes, word_codes

#: Hashes that a sketch keeps.
KEPT = 64
#: Chance that two documents just similar enough are missed.
MISSED = 1e-6
#: Kept hashes are counted in so many classes, to tell common ones from rare ones.
CLASSES = 1 << 20
#: Documents, and shingles of all of them, that are compared in one task at a time.
TOGETHER, SHINGLES_TOGETHER = 4096, 1 << 22
#: Columns of the matrix of documents and hashes that are multiplied at a time.
COLUMNS = 2048


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``size`` words; fewer words are one shingle."""
    codes = word_codes(text.lower().split())
    return np.unique(gram_hashes(codes, min(size, len(codes)))) if len(codes) else codes


@cache
def shared_at_least(percent: int) -> int:
    """How many kept hashes two sketches have in common if the documents are ``percent`` similar."""
    p, below = percent / 100, 0.0
    for shared in range(KEPT + 1):
        below += comb(KEPT, shared) * p**shared * (1 - p) ** (KEPT - shared)
        if below > MISSED:
            return max(shared, 1)
    return KEPT


def needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The same for documents with ``sizes`` shingles; exact if the sketches hold all of them."""
    whole = -(-sizes * percent // 100)
    return np.where(sizes <= KEPT * percent // 100, whole, np.minimum(shared_at_least(percent), whole))


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """For each two of the sets the number of values in both."""
    total = np.zeros((len(sets), len(sets)), np.int64)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(shared.sum()), COLUMNS):
        own = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        part = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - start)), np.float32)
        part[row[own], column[own] - start] = 1
        total += (part @ part.T).astype(np.int64)
    return total


def groups_of(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row that can be reached."""
    a, b = np.nonzero(linked)
    label = np.arange(len(linked))
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        label = label[label]
        if (label == before).all():
            return label


def likely_groups(sketches: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Groups of documents that may be similar, judged by the union of two sketches.

    Up to the smaller of the two largest kept hashes, both sketches are complete, so the share
    of common hashes there estimates the similarity.
    """
    common = common_counts(sketches)
    ends = np.array([s[-1] if size > len(s) else np.iinfo(np.uint64).max for s, size in zip(sketches, sizes)], np.uint64)
    up_to = np.stack([np.searchsorted(s, ends, side="right") for s in sketches])
    least = np.minimum(up_to, np.diag(up_to)[:, None])
    union = least + least.T - common
    whole = sizes <= KEPT
    share = np.where(whole[:, None] & whole[None, :], percent, 100 * shared_at_least(percent) // KEPT)
    return groups_of(100 * common >= share * union)


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Groups of documents linked by a similarity of ``percent`` or more, by all their shingles."""
    common, sizes = common_counts(sets), np.array([len(s) for s in sets])
    return groups_of(100 * common >= percent * (sizes[:, None] + sizes - common))


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Lists of signed numbers as arrays of unsigned ones."""
    lists = column.combine_chunks()
    return np.split(lists.flatten().to_numpy().view(np.uint64), np.cumsum(lists.value_lengths().to_numpy())[:-1])


def sketched(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, ``content`` (equal for equal sets of shingles) and the sketch."""
    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        sets = [shingle_set(text, size) for text in texts]
        return {
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "content": pa.array(np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)),
            "sketch": pa.array([s[:KEPT].view(np.int64) for s in sets], pa.list_(pa.int64())),
        }

    return map_texts(docs, work, "n_shingles long, content long, sketch array<long>", ["doc_id"])


def listed(sketches: DataFrame, percent: int) -> DataFrame:
    """``value`` and ``node``: each document under its rarest kept hashes."""
    of_class = F.pmod("value", F.lit(CLASSES)).alias("class")
    counts = np.zeros(CLASSES, np.int64)
    for row in sketches.select(F.explode("sketch").alias("value")).groupBy(of_class).count().toLocalIterator():
        counts[row["class"]] = row["count"]
    frequent = sketches.sparkSession.sparkContext.broadcast(counts)

    def choose(batches):
        for batch in batches:
            kept = _arrays(pa.chunked_array([batch.column("sketch")]))
            most = [len(s) + 1 for s in kept] - needed(batch.column("n_shingles").to_numpy(), percent)
            rare = [s[np.lexsort((s, frequent.value[(s % np.uint64(CLASSES)).astype(np.int64)]))[:n]].view(np.int64) for s, n in zip(kept, most)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("n_shingles"), pa.array(rare, pa.list_(pa.int64()))], ["node", "n_shingles", "values"])

    rare = sketches.mapInArrow(choose, "node long, n_shingles long, values array<long>")
    return rare.select(F.explode("values").alias("value"), "node", "n_shingles")


def compared_together(lists: DataFrame) -> DataFrame:
    """``value``, ``part`` and ``node``: the lists to compare, long ones cut into blocks.

    Lists with the same documents are kept once.  Each two blocks of a long list meet in one part.
    """
    every = lists.groupBy("value").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"),
        F.sum(F.shiftright(F.xxhash64("node"), 32)).alias("one"), F.sum(F.xxhash64("node").bitwiseAND(0xFFFFFFFF)).alias("other"),
    )
    chosen = every.where("n > 1").groupBy("n", "one", "other").agg(F.min(F.struct("value", "shingles")).alias("list"))
    blocks = F.ceil(2 * F.greatest(F.col("n") / TOGETHER, F.col("list.shingles") / SHINGLES_TOGETHER))
    rows = lists.join(chosen.select("list.value", blocks.alias("blocks")), "value")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    parts = F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != own),
        lambda other: F.least(other, own) * F.col("blocks") + F.greatest(other, own),
    )
    return rows.select("value", "node", F.explode(F.when(F.col("blocks") > 2, parts).otherwise(F.array(F.lit(0).cast("long")))).alias("part"))


def near_links(docs: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """Links a, b that connect all documents of a group of similar ones; few more than there are documents."""
    def likely(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        label = likely_groups(_arrays(table["sketch"]), table["n_shingles"].to_numpy(), percent)
        group = np.zeros(len(nodes), np.uint64)
        np.bitwise_xor.at(group, label, gram_hashes(nodes.view(np.uint64), 1))
        several = np.bincount(label, minlength=len(nodes))[label] > 1
        return pa.table({"group": group[label][several].view(np.int64), "node": nodes[several]})

    def verified(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        first = nodes[similar_groups(_arrays(table["shingles"]), percent)]
        return pa.table({"a": nodes[first != nodes], "b": first[first != nodes]})

    together = compared_together(listed(sketches, percent)).join(sketches, "node")
    groups = cut_lineage(together.select("value", "part", "node", "n_shingles", "sketch").groupBy("value", "part").applyInArrow(likely, "group long, node long").distinct())
    known = docs.sparkSession.sparkContext.broadcast(bit_filter(groups, "node"))

    def whole_sets(batches):
        for batch in batches:
            for part in slices(batch.filter(pa.array(in_filter(known.value, batch.column("node").to_numpy().view(np.uint64))))):
                sets = [shingle_set(text, size).view(np.int64) for text in utf8_texts(part)]
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("node"), "text")
    sets = texts.mapInArrow(whole_sets, "node long, shingles array<long>")
    return groups.join(sets, "node").select("group", "node", "shingles").groupBy("group").applyInArrow(verified, "a long, b long")


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by steps of a Jaccard similarity of ``percent`` or more.

    Words are runs of characters other than white space, with A-Z in lower case; a document is
    the set of its shingles of ``shingle_words`` words, and fewer words are one shingle.  A text
    without words (null, empty) is linked with nothing.  Returns, for every input row, doc_id,
    n_shingles and component_id, the smallest doc_id of the group.  Rows with the same doc_id
    count as one document; a row without a doc_id joins the group of an equal one if there is
    one, else its component_id is null.
    """
    rows = cut_lineage(sketched(docs, shingle_words))
    distinct = cut_lineage(
        rows.where("doc_id is not null and n_shingles > 0").groupBy("content")
        .agg(F.min("doc_id").cast("long").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    )
    components = smallest_reachable(near_links(docs, distinct, shingle_words, percent))
    groups = distinct.select("content", "node").join(components, "node", "left").select("content", F.coalesce("component", "node").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id").cast("long"))
    return rows.select("doc_id", "n_shingles", "content").join(groups, "content", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of every document, and whether it is the one of its group to keep."""
    found = similar_documents(read_table(spark, source_dir, "documents"), shingle_words=5, percent=85)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
