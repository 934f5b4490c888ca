"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: What stands for each byte when words are taken: digits, small letters and all bytes from 128
#: on stay, capital letters become small, anything else separates words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def plain_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_WORD_BYTES).split()


#: Bits of the filters below.
FILTER_BITS = 1 << 23


def bit_filter(df: DataFrame, column: str) -> np.ndarray:
    """A bit for each 64-bit hash in ``column``.

    Its size is the same for any number of hashes.  It lets all of them pass and few others,
    so that rows without a partner do not have to be shuffled to a join.
    """
    place = F.pmod(F.col(column), F.lit(FILTER_BITS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(`{column}`, 64) as int))")
    known = np.zeros(FILTER_BITS // 64, np.int64)
    for word, bits in df.groupBy(F.shiftright(place, 6)).agg(F.bit_or(bit)).toLocalIterator():
        known[word] = bits
    return known.view(np.uint64)


def in_filter(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned hashes may be in the filter."""
    place = hashes % np.uint64(FILTER_BITS)
    return known[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, as ``spark.checkpoint.dir`` names it.

    Only a local session that names none gets a temporary folder; on a cluster a missing
    setting is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = context.getConf().get("spark.checkpoint.dir")
        if folder is None:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and go on from the stored rows."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def packed(docs: DataFrame) -> DataFrame:
    """``document`` (the whole input row, which holds the text) and ``doc_id``."""
    return docs.select(F.struct("*").alias("document"), F.col("doc_id"))


def unpacked(df: DataFrame, columns: list[str], text: str | None = None) -> DataFrame:
    """The input columns back from ``document``; ``text`` names the column with the new text.

    ``n_chars`` follows the new text where the input has that column.
    """
    new = {} if text is None else {"text": F.col(text), "n_chars": F.char_length(text).cast("long")}
    return df.select(*(new.get(c, F.col("document")[c]).alias(c) for c in columns))


def map_texts(df: DataFrame, work: Callable[[list[bytes]], dict[str, pa.Array]], schema: str, keep: list[str]) -> DataFrame:
    """Add columns computed by ``work`` from the UTF-8 bytes of ``text``; a null text counts as empty.

    ``work`` gets the texts of some rows and returns one array for each column of ``schema``.
    The columns in ``keep`` are passed on; with ``document`` among them, the text is read from
    there.  Rows go through in slices of bounded size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out = work(utf8_texts(part))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *out.values()], [*keep, *out])

    kept = df.select(*keep)
    types = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), schema])
    return df.select(*keep, *([] if "document" in keep or "text" in keep else ["text"])).mapInArrow(run, types)


def utf8_texts(batch: pa.RecordBatch) -> list[bytes]:
    """The texts of a batch, from ``document`` or else from ``text``; a null text is empty."""
    text = pc.struct_field(batch.column("document"), "text") if "document" in batch.schema.names else batch.column("text")
    return [x or b"" for x in text.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most_bytes``; a longer row stays whole."""
    rows = max(1, int(batch.num_rows * most_bytes / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
