"""Centroid clustering of 64-component vectors by bit planes.

The components of a vector are whole numbers.  Their lowest bits together make one 64-bit
word, the next bits another, and so on: the bit planes.  A dot product is then a weighted sum
of the bits that planes of both vectors have in common, counted 64 components at a time, and
distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelake.llm.common import cut_lineage, read_table

COMPONENTS = 64
#: Largest size of a component: squared distances up to it fit into 64 bits.
LARGEST = 1 << 27
#: Vectors that are compared with the centroids at a time.
AT_ONCE = 4096


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Words whose bits are the first, second, ... bits of 64 components; the last one holds the signs."""
    count = int(np.abs(numbers).max(initial=0)).bit_length() + 1
    bits = (numbers[:, None, :] >> np.arange(count)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def whole_numbers(planes: np.ndarray) -> np.ndarray:
    """The components again."""
    bits = np.unpackbits(np.ascontiguousarray(planes)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("npc,p->nc", bits, weights(planes.shape[1]))


def weights(count: int) -> np.ndarray:
    """What a bit of each plane counts."""
    return np.array([*(1 << i for i in range(count - 1)), -(1 << (count - 1))], np.int64)


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot product of each vector on the left with each on the right, from their planes."""
    total = np.zeros((len(left), len(right)), np.int64)
    for i, own in enumerate(weights(left.shape[1])):
        for j, other in enumerate(weights(right.shape[1])):
            total += own * other * np.bitwise_count(left[:, i, None] & right[None, :, j])
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the nearest centroid (the first one on ties) and the squared distance."""
    own, other = whole_numbers(planes), bit_planes(centroids)
    distance = (own**2).sum(axis=1)[:, None] - 2 * dot_products(planes, other) + (centroids**2).sum(axis=1)
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(own)), cluster]


def packed_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and the bit planes of floor(``scale`` * component) of all valid vectors."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding")
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(values), COMPONENTS), False))
            numbers = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, COMPONENTS)
            valid = np.isfinite(numbers).all(axis=1)
            numbers = np.floor(scale * numbers[valid])
            if (np.abs(numbers) > LARGEST).any():
                raise ValueError(f"a component is beyond {LARGEST} / {scale}; scale the vectors down")
            planes = bit_planes(numbers.astype(np.int64))
            words = pa.array(list(planes.view(np.int64)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(valid)), words], ["vec_id", "planes"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(pack, "vec_id long, planes array<long>")


def _planes(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and planes of rows with equally many planes, a bounded number at a time."""
    flat, counts = lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy()
    starts = np.cumsum(counts) - counts
    for count in np.unique(counts):
        rows = np.flatnonzero(counts == count)
        for first in range(0, len(rows), AT_ONCE):
            some = rows[first : first + AT_ONCE]
            yield some, flat[starts[some, None] + np.arange(count)]


def assigned(packed: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and distance of every vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = np.zeros((2, batch.num_rows), np.int64)
            for rows, planes in _planes(batch.column("planes")):
                cluster[rows], distance[rows] = nearest(planes, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return packed.mapInArrow(assign, "vec_id long, cluster int, distance long")


def moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one more round; one without vectors stays."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, planes in _planes(batch.column("planes")):
                cluster, _ = nearest(planes, centroids)
                np.add.at(sums, cluster, whole_numbers(planes))
                sizes += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "size", "sums"])

    parts = packed.mapInArrow(add_up, "cluster long, size long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("size").alias("size"), *(F.sum(F.col("sums")[i]).alias(f"c{i}") for i in range(COMPONENTS)))
    after = centroids.copy()
    for cluster, size, *sums in totals.collect():
        after[cluster] = [total // size for total in sums]
    return after


def clustered(vectors: DataFrame, clusters: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors (vec_id, embedding) to the nearest of ``clusters`` centroids.

    Vectors count if they have exactly 64 components, none of them null or infinite; each
    component x becomes floor(``scale`` * x).  The centroids start at the vectors whose hash of
    ``seed`` and vec_id is smallest, and move ``rounds`` times to the mean of their vectors,
    rounded down.  Returns vec_id, cluster and the squared distance, stored, and the centroids.
    A vector without a vec_id is assigned, but no centroid starts there; with fewer vectors than
    ``clusters`` there are fewer centroids, and without any the result is empty.
    """
    packed = cut_lineage(packed_vectors(vectors, scale))
    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id")).cast("binary"), 256)
    first = packed.where("vec_id is not null").orderBy(drawn, "planes").limit(clusters).select("planes").collect()
    if not first:
        return cut_lineage(packed.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0)), np.zeros((0, COMPONENTS), np.int64)
    centroids = np.concatenate([whole_numbers(np.array([row["planes"]], np.int64).view(np.uint64)) for row in first])
    for _ in range(rounds):
        centroids = moved(packed, centroids)
    return cut_lineage(assigned(packed, centroids)), centroids


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every valid vector, with the spread of the clusters and a digest of each centroid."""
    found, centroids = clustered(read_table(spark, source_dir, "embeddings"), clusters=40, rounds=5, scale=256, seed=2)
    texts = [(i, ",".join(map(str, row))) for i, row in enumerate(centroids.tolist())]
    digests = spark.createDataFrame(texts, "cluster int, centroid string").select("cluster", F.sha2(F.col("centroid").cast("binary"), 256).alias("centroid_sha256"))
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = spread.agg(F.sum("cluster_inertia").alias("inertia"))
    of_cluster = spread.join(digests, "cluster").join(F.broadcast(whole))
    return found.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
