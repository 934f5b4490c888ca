"""Near-duplicate documents by SimHash fingerprints, compared in bit slices.

Two fingerprints that differ in at most ``radius`` bits agree on some half of their blocks
when there are twice as many blocks as ``radius`` bits.  So each fingerprint is filed under
every such choice of blocks, and only fingerprints filed together are compared.  For the
comparison the fingerprints are stored as 64 bit planes, one bit of each fingerprint to a
plane; a few bitwise counters add up the distances of 64 pairs in each machine word, and a
pass ends as soon as all of its pairs are beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelake.llm.common import cut_lineage, map_texts, packed, read_table, unpacked
from dinelake.llm.components import smallest_reachable

BITS = 64
#: Shingles whose bits are counted at a time.
COUNTED_AT_ONCE = 1 << 16
#: Fingerprints compared at a time, and planes added up between two looks at the distances.
COMPARED_AT_ONCE, PLANES_AT_ONCE = 1 << 16, 8
#: Groups larger than this are filed again under more bits before they are compared.
LARGE_GROUP = 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority of each bit over the hashes of all word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*columns))
    total = len(columns[-1])
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64, total)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, total, COUNTED_AT_ONCE):
        part = hashes[start : start + COUNTED_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, keep: list[str]) -> DataFrame:
    """The columns in ``keep`` and the fingerprint of ``text`` as a signed 64-bit number."""
    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        found = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64)
        return {"fingerprint": pa.array(found.view(np.int64))}

    return map_texts(docs, work, "fingerprint long", keep)


def filed(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint under every mask that two fingerprints within ``radius`` may share.

    A group may hold a large part of all fingerprints.  Such groups are filed again: their
    free bits are cut into ``radius`` + 1 parts, of which two near fingerprints share one.
    """
    blocks = np.array_split(np.arange(BITS), 2 * radius if radius else 1)
    masks = [_mask(np.concatenate(some)) for some in combinations(blocks, max(len(blocks) - radius, 1))]

    def under(df: DataFrame, choices) -> DataFrame:
        return df.select("node", "fingerprint", F.explode(choices).alias("mask")).withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))

    rows = under(prints, F.array(*map(F.lit, masks)))
    if not radius:
        return rows
    finer = F.create_map(*(x for mask in masks for x in (F.lit(mask), F.array(*(F.lit(_signed(mask | _mask(part))) for part in np.array_split(_free(mask), radius + 1))))))
    large = rows.groupBy("mask", "shared").agg(F.count("*").alias("n")).where(F.col("n") > LARGE_GROUP)
    marked = rows.join(large, ["mask", "shared"], "left")
    return under(marked, F.when(F.col("n").isNull(), F.array("mask")).otherwise(finer[F.col("mask")]))


def _mask(bits: np.ndarray) -> int:
    return _signed(sum(1 << int(bit) for bit in bits))


def _signed(mask: int) -> int:
    mask &= (1 << BITS) - 1
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _free(mask: int) -> np.ndarray:
    return np.array([bit for bit in range(BITS) if not mask >> bit & 1])


def _packed(bits: np.ndarray) -> np.ndarray:
    """Booleans along the last axis as the bits of 64-bit words, with one spare word."""
    words = np.packbits(bits, axis=-1, bitorder="little")
    room = [(0, 0)] * (bits.ndim - 1) + [(0, -words.shape[-1] % 8 + 8)]
    return np.ascontiguousarray(np.pad(words, room)).view("<u8")


def _shifted(words: np.ndarray, by: int) -> np.ndarray:
    """Bit i + ``by`` at the place of bit i."""
    whole, part = divmod(by, 64)
    words = words[..., whole:]
    if not part:
        return words
    after = np.zeros_like(words)
    after[..., :-1] = words[..., 1:]
    return (words >> np.uint64(part)) | (after << np.uint64(64 - part))


def near_pairs(prints: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints of one group that differ in ``radius`` bits at most.

    ``groups`` is sorted.  Each pass compares all rows with those a fixed number of places
    further on, so that many small groups are done together.
    """
    counters = radius.bit_length()
    sizes = np.bincount(groups)[groups] if len(groups) else groups
    rows = np.arange(len(prints))
    for apart in range(1, int(sizes.max(initial=0))):
        if apart & (apart - 1) == 0:  # from time to time, leave out the groups that are done
            rows = rows[sizes[rows] > apart]
            planes = _packed(np.unpackbits(prints[rows].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T)
        together = groups[rows[apart:]] == groups[rows[:-apart]]
        alive = _packed(together)
        other = _shifted(planes, apart)[:, : alive.size]
        distance = [np.zeros_like(alive) for _ in range(counters)]
        for start in range(0, BITS, PLANES_AT_ONCE):
            for plane in range(start, start + PLANES_AT_ONCE):
                carry = planes[plane, : alive.size] ^ other[plane]
                for counter in distance:
                    counter ^= carry
                    carry &= ~counter
                alive &= ~carry
            if radius:
                alive &= ~_above(distance, radius)
            if not alive.any():
                break
        else:
            left = np.flatnonzero(np.unpackbits(alive.view(np.uint8), bitorder="little")[: len(together)])
            yield rows[left], rows[left + apart]


def _above(distance: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits whose counters hold more than ``radius``."""
    above, equal = np.zeros_like(distance[0]), ~np.zeros_like(distance[0])
    for place in reversed(range(len(distance))):
        if radius >> place & 1:
            equal &= distance[place]
        else:
            above |= equal & distance[place]
            equal &= ~distance[place]
    return above


def _joining(nodes: np.ndarray, prints: np.ndarray, groups: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that hold each cluster together: fewer than there are rows, however many pairs are near."""
    label, ends = np.arange(len(nodes)), ([], [])

    def root(i: int) -> int:
        while label[i] != i:
            label[i] = label[label[i]]
            i = label[i]
        return i

    for left, right in near_pairs(prints, groups, radius):
        new = label[left] != label[right]
        for i, j in zip(left[new].tolist(), right[new].tolist()):
            a, b = root(i), root(j)
            if a != b:
                label[max(a, b)] = min(a, b)
                ends[0].append(int(nodes[i]))
                ends[1].append(int(nodes[j]))
        while new.any() and (label[label] != label).any():
            label = label[label]
    return ends


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links a, b between distinct fingerprints (node, fingerprint) within ``radius`` bits.

    Every pair within the radius is connected through the links; not every pair is listed.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.any(rows[1:, 2:] != rows[:-1, 2:], axis=1)
            groups = np.concatenate([[0], np.cumsum(new)]) if len(rows) else np.zeros(0, np.int64)
            a, b = _joining(rows[:, 0], rows[:, 1].view(np.uint64), groups, radius)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            held.append(np.stack([batch.column(c).to_numpy() for c in ("node", "fingerprint", "mask", "shared")], axis=1))
            if sum(map(len, held)) < COMPARED_AT_ONCE:
                continue
            rows = np.concatenate(held)
            last = np.flatnonzero(np.any(rows[:, 2:] != rows[-1, 2:], axis=1))
            whole = last[-1] + 1 if len(last) else 0
            if whole:
                yield links(np.ascontiguousarray(rows[:whole]))
            held = [rows[whole:]]
        if held:
            yield links(np.concatenate(held))

    ordered = filed(prints, radius).repartition("mask", "shared").sortWithinPartitions("mask", "shared", "fingerprint")
    return ordered.select("node", "fingerprint", "mask", "shared").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``radius`` bits at most.

    Words are runs of characters other than white space, with A-Z in lower case; a text of
    fewer than ``shingle_words`` words is one shingle, and one without words (null, empty)
    has fingerprint 0.  Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of the group.  A row without a doc_id
    joins the group of an equal fingerprint if there is one; else its component_id is null.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, ["doc_id"]))
    distinct = cut_lineage(
        prints.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("node"))
    )
    components = smallest_reachable(near_links(distinct, radius))
    groups = distinct.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id stays.

    Rows without a doc_id stay.  Of several rows with the same doc_id, all stay or none.
    """
    dropped = near_duplicates(docs, shingle_words, radius).where("doc_id <> component_id").select("doc_id")
    return unpacked(packed(docs).join(dropped, "doc_id", "left_anti"), docs.columns)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=3, radius=3)
