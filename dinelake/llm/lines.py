"""Removal of lines that many documents share, such as menus, notices and licence lines."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelake.llm.common import cut_lineage, packed, read_table, slices, unpacked, utf8_texts


def line_keys(text: bytes, min_chars: int) -> Iterator[bytes | None]:
    """For each line a 128-bit hash of its trimmed text in lower case; None if it is too short."""
    for line in text.lower().split(b"\n"):
        key = line.strip()
        long_enough = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)
        yield xxhash.xxh3_128_digest(key) if long_enough else None


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop each repeated line from all documents but the one with the largest doc_id.

    Lines are compared by their text without outer white space and with A-Z in lower case.
    Lines of ``min_chars`` code points or more that ``min_docs`` documents or more hold are
    repeated; within the document that keeps such a line, all of its copies stay.

    Returns document (the input row), doc_id, n_lines (before), n_dropped and kept_text.  A
    null or empty text is one empty line, kept as an empty text.  Every row counts as a
    document.  Rows without a doc_id count, but keep all of their lines.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, found = [], []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), utf8_texts(part)):
                    distinct = {key for key in line_keys(text, min_chars) if key}
                    ids += [doc_id] * len(distinct)
                    found += distinct
                yield pa.RecordBatch.from_arrays([pa.array(ids, part.column("doc_id").type), pa.array(found, pa.binary())], ["doc_id", "line"])

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                totals, dropped, texts = [], [], []
                for text, drop in zip(utf8_texts(part), part.column("drop").to_pylist()):
                    lines = text.split(b"\n")
                    totals.append(len(lines))
                    if drop:
                        drop = set(drop)
                        lines = [line for line, key in zip(lines, line_keys(text, min_chars)) if key not in drop]
                        text = b"\n".join(lines)
                    dropped.append(totals[-1] - len(lines))
                    texts.append(text)
                yield pa.RecordBatch.from_arrays(
                    [part.column("document"), part.column("doc_id"), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["document", "doc_id", "n_lines", "n_dropped", "kept_text"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    lines = cut_lineage(docs.select("doc_id", "text").mapInArrow(keys, f"doc_id {id_type}, line binary"))
    repeated = lines.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")).where(F.col("n_docs") >= min_docs)
    drops = (
        lines.join(repeated.select("line", "keeper"), "line").where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id").agg(F.collect_set("line").alias("drop"))
    )
    rows = packed(docs)
    row_type = rows.schema["document"].dataType.simpleString()
    return rows.join(drops, "doc_id", "left").select("document", "doc_id", "drop").mapInArrow(
        rebuild, f"document {row_type}, doc_id {id_type}, n_lines long, n_dropped long, kept_text string"
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with their repeated lines removed; all rows and columns stay."""
    return unpacked(dedup_lines(docs), docs.columns, text="kept_text")


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What line removal does to each document: counts, and a digest of the text that stays."""
    return dedup_lines(read_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
