"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a wide vector of small numbers, and a document's fingerprint is
the sum of its paragraphs' vectors modulo a power of two.  The order of paragraphs does not
matter, and a paragraph is inserted or deleted by adding or subtracting its vector, without
the rest of the text.  The difference of two fingerprints is the sum over the paragraphs that
only one side has, so its length estimates how many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinelake.llm.common import read_table

#: Numbers in a vector, the bits that a paragraph gives each of them, and the bits of a sum.
LANES, HASH_BITS, SUM_BITS = 32, 16, 32
HALF_SUM = 1 << (SUM_BITS - 1)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the fingerprint of ``text`` as an array of ``LANES`` sums.

    Paragraphs end at line breaks.  Each hash of a paragraph holds several of its numbers.
    """
    per_hash = 64 // HASH_BITS

    def hashes(group: int) -> Column:
        return F.transform("paragraphs", lambda paragraph: F.xxhash64(F.lit(group), paragraph))

    def lane(i: int) -> Column:
        low = HASH_BITS * (i % per_hash)
        number = lambda h: F.shiftrightunsigned(h, low).bitwiseAND(F.lit((1 << HASH_BITS) - 1)) - (1 << (HASH_BITS - 1))
        return F.aggregate(f"hashes{i // per_hash}", F.lit(0).cast("long"), lambda total, h: total + number(h))

    groups = {f"hashes{group}": hashes(group) for group in range(LANES // per_hash)}
    hashed = df.withColumn("paragraphs", F.split(text, "\n", -1)).withColumns(groups)
    return hashed.withColumn(name, modulo(F.array(*map(lane, range(LANES))))).drop("paragraphs", *groups)


def modulo(sums: Column) -> Column:
    """Sums brought back to between -2^31 and 2^31 - 1."""
    return F.transform(sums, lambda x: F.pmod(x + HALF_SUM, F.lit(1 << SUM_BITS)) - HALF_SUM)


def added(one: Column, other: Column, sign: int = 1) -> Column:
    """The fingerprint after the paragraphs of ``other`` are inserted (or with -1 deleted)."""
    return modulo(F.zip_with(one, other, lambda a, b: a + sign * b))


def likeness(one: Column, other: Column, paragraphs: Column) -> Column:
    """Estimated share of common paragraphs, from 0 to 1; ``paragraphs`` counts those of both texts."""
    square = F.aggregate(added(one, other, -1), F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    differing = square / (LANES * ((1 << HASH_BITS) ** 2 / 12))
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - differing / paragraphs))


def as_text(sums: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.lower(F.array_join(F.transform(sums, lambda x: F.lpad(F.hex(F.pmod(x, F.lit(1 << SUM_BITS))), SUM_BITS // 4, "0")), ""))


def followed_by_next(docs: DataFrame, rows_per_block: int = 1000, most_blocks: int = 10_000) -> DataFrame:
    """doc_id, text and next_text, the text of the next larger doc_id; after the last comes the first.

    The ids are cut into blocks of about equal size at approximate quantiles.  The first row
    of each block also goes to the end of the block before it, so blocks are ordered apart
    from each other and each text is shuffled once.  Only the cuts, ``most_blocks`` numbers
    at most, reach Spark's driver.  Rows without a doc_id come first; a null text is empty.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    n = rows.count()
    blocks = max(1, min(most_blocks, n // rows_per_block))
    quantiles = [i / blocks for i in range(blocks)]
    cuts = rows.agg(F.min("key"), F.percentile_approx("key", quantiles, 100 * blocks)).first()
    cuts = sorted({cuts[0], *cuts[1]}) if n else [0]

    # Two short lookups, first among every hundredth cut and then among the hundred after it.
    width = 100
    table = F.array(*(F.array(*map(F.lit, cuts[i : i + width])) for i in range(0, len(cuts), width)))
    heads = F.array(*map(F.lit, cuts[::width]))
    coarse = F.size(F.filter(heads, lambda cut: cut <= F.col("key")))
    rows = rows.withColumn("coarse", coarse).withColumn(
        "block", (F.col("coarse") - 1) * width + F.size(F.filter(F.element_at(table, F.col("coarse")), lambda cut: cut <= F.col("key")))
    ).withColumn("first", F.array_contains(F.element_at(table, F.col("coarse")), F.col("key")))
    before = F.when(F.col("block") == 1, len(cuts)).otherwise(F.col("block") - 1)
    places = F.when(F.col("first"), F.array(F.struct(F.col("block"), F.lit(False).alias("guest")), F.struct(before.alias("block"), F.lit(True).alias("guest"))))
    placed = rows.select("doc_id", "text", "key", F.explode(F.coalesce(places, F.array(F.struct(F.col("block"), F.lit(False).alias("guest"))))).alias("place"))
    order = Window.partitionBy("place.block").orderBy("place.guest", "key", F.xxhash64("text"))
    return placed.withColumn("next_text", F.lead("text").over(order)).where("not place.guest").select("doc_id", "text", "next_text")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how alike they and its neighbour are.

    The edited copy ends in as much of the next document's beginning as half of the text, or
    all of it if it is shorter.  Returns doc_id, n_chars, edited_text, fingerprint,
    edited_fingerprint, near_edited and near_next.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = followed_by_next(docs).withColumn("n_chars", F.char_length("text").cast("long")).withColumn(
        "edited_text", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    )
    texts = ("text", "edited_text", "next_text")
    for name in texts:
        rows = with_fingerprint(rows, name, f"{name}_vector")
    count = lambda name: F.length(name) - F.length(F.replace(name, F.lit("\n"), F.lit(""))) + 1
    prints = rows.select(
        "doc_id", "n_chars", "edited_text", *(f"{name}_vector" for name in texts), *(count(name).alias(f"{name}_count") for name in texts)
    )
    near = lambda other: likeness(F.col("text_vector"), F.col(f"{other}_vector"), F.col("text_count") + F.col(f"{other}_count"))
    return prints.select(
        "doc_id", "n_chars", "edited_text", as_text(F.col("text_vector")).alias("fingerprint"), as_text(F.col("edited_text_vector")).alias("edited_fingerprint"),
        near("edited_text").alias("near_edited"), near("next_text").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document before and after an edit."""
    return edited_fingerprints(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )
