"""Personal data in documents, and the words that give it away.

E-mail addresses, network addresses, payment cards and phone numbers are protected values.
Most of them stand in one document only, so a value also counts as one of its kind and of its
group (the domain of a mail address, the first digits of a number).  A word that stands in
documents with such a value, kind or group, and in few documents without it, tells readers
what was removed.  How much it tells is the pointwise mutual information of the two, as a
share of the information in the value, kind or group itself; 1 means that the word never
stands in a document without it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelake.llm.common import bit_filter, cut_lineage, in_filter, map_texts, packed, plain_words, read_table, slices, utf8_texts

KINDS = ("email", "ip", "card", "phone", "term")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MAYBE = re.compile(r"[0-9@]")
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
FOUND = "array<struct<start: int, order: int, kind: string, end: int>>"
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("order", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
MENTION = "array<struct<term: bigint, places: array<struct<start: int, end: int>>>>"
MENTION_TYPE = pa.list_(pa.struct([("term", pa.int64()), ("places", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))
LONGS = pa.list_(pa.int64())


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, each found from its @ so that long runs of letters cost little."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while domain and start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if domain and start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def values(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of every protected value."""
    if not MAYBE.search(text):
        return []
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def entities(text: str, found: list[tuple[int, int, int]]) -> set[str]:
    """What the values of a text are: each value, its group and its kind."""
    out = set()
    for start, k, end in found:
        value = text[start:end].lower()
        if k == 0:
            group = value.rpartition("@")[2]
        elif k == 1:
            group = value.rpartition(".")[0]
        else:
            value = "".join(filter(str.isdigit, value))
            group = value[:6] if k == 2 else value[:-4]
        out |= {KINDS[k], f"{KINDS[k]} {value}", f"{KINDS[k]} {group} ..."}
    return out


def blanked(text: str, found: list[tuple[int, int, int]]) -> str:
    """The text with spaces in place of its values; all else keeps its place."""
    parts, done = [], 0
    for start, _, end in found:
        if end > done:
            start = max(start, done)
            parts += [text[done:start], " " * (end - start)]
            done = end
    return "".join([*parts, text[done:]]) if found else text


def _codes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def _passing(lists: pa.ListArray, known: np.ndarray) -> pa.ListArray:
    """The lists without the hashes that are not in the filter."""
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    codes = lists.flatten().to_numpy()
    passes = in_filter(known, codes.view(np.uint64))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(passes)])[ends], pa.int32()), pa.array(codes[passes]))


def telling_words(docs: DataFrame, threshold: float, min_docs: int) -> DataFrame:
    """term: the hash of each word that discloses ``threshold`` or more of a value, its group or its kind.

    Words and values are counted together by whole document.  What stands in fewer than
    ``min_docs`` documents with a value cannot be telling and is left out early.
    """
    def with_values(texts: list[bytes]) -> dict[str, pa.Array]:
        held, words = [], []
        for text in map(bytes.decode, texts):
            found = values(text)
            held.append(_codes(e.encode() for e in entities(text, found)).view(np.int64))
            words.append(_codes(set(plain_words(blanked(text, found).encode())) if found else ()).view(np.int64))
        return {"entities": pa.array(held, LONGS), "terms": pa.array(words, LONGS)}

    n_docs = docs.count()
    protected = cut_lineage(map_texts(docs, with_values, "entities array<bigint>, terms array<bigint>", []).where(F.size("entities") > 0))
    often = lambda column, name: protected.select(F.explode(column).alias(name)).groupBy(name).agg(F.count("*").alias(f"n_{name}")).where(F.col(f"n_{name}") >= min_docs)
    entity, term = cut_lineage(often("entities", "entity")), cut_lineage(often("terms", "term"))
    context = docs.sparkSession.sparkContext
    near = context.broadcast(bit_filter(term, "term"))

    def elsewhere(texts: list[bytes]) -> dict[str, pa.Array]:
        """In how many of the texts without a value each word stands, all in the first row."""
        own = [np.zeros(0, np.uint64)]
        for text in texts:
            if not values(text.decode()):
                codes = _codes(set(plain_words(text)))
                own.append(codes[in_filter(near.value, codes)])
        terms, counts = np.unique(np.concatenate(own), return_counts=True)
        sums = [{"term": term, "n": n} for term, n in zip(terms.view(np.int64).tolist(), counts.tolist())]
        return {"terms": pa.array([sums] + [[]] * (len(texts) - 1), pa.list_(pa.struct([("term", pa.int64()), ("n", pa.int64())])))}

    without = map_texts(docs, elsewhere, "terms array<struct<term: bigint, n: bigint>>", []).select(F.inline("terms")).groupBy("term").agg(F.sum("n").alias("n"))
    # A word tells enough if this share of its documents holds the value; the rarer the value, the smaller the share.
    share = lambda n: F.pow(n / F.lit(float(max(n_docs, 1))), F.lit(1 - threshold))
    n_all = F.col("n_term") + F.coalesce("n", F.lit(0))
    term = cut_lineage(term.join(without, "term", "left").where(F.col("n_term") >= n_all * share(F.lit(min_docs)) * (1 - 1e-9)).select("term", n_all.alias("n_all")))
    filters = context.broadcast((bit_filter(entity, "entity"), bit_filter(term, "term")))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([_passing(batch.column(i), known) for i, known in enumerate(filters.value)], ["entities", "terms"])

    pairs = (
        protected.mapInArrow(judged, protected.schema).select(F.explode("entities").alias("entity"), "terms").select("entity", F.explode("terms").alias("term"))
        .groupBy("entity", "term").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= min_docs)
    )
    enough = lambda n: F.col("n_both") >= F.col("n_all") * share(n) * (1 - 1e-9)
    return (
        pairs.join(term, "term").where(enough(F.col("n_both"))).join(entity, "entity")
        .where(enough(F.col("n_entity")) & (F.col("n_entity") < n_docs)).select("term").distinct()
    )


def find_personal_data(docs: DataFrame, threshold: float = 0.9, min_docs: int = 3) -> DataFrame:
    """doc_id and found, an array of kind, start and end (exclusive) in code points, for each row.

    Values come first.  A word is found as a ``term`` wherever it stands, also in documents
    without a value, if ``min_docs`` documents or more hold it together with the same value,
    group or kind and it discloses ``threshold`` or more of that.  A null text is empty.
    """
    telling = cut_lineage(telling_words(docs, threshold, min_docs))
    known = docs.sparkSession.sparkContext.broadcast(bit_filter(telling, "term"))

    def scan(texts: list[bytes]) -> dict[str, pa.Array]:
        spans, mentions = [], []
        for text in map(bytes.decode, texts):
            found = values(text)
            spans.append([{"start": a, "order": k, "kind": KINDS[k], "end": b} for a, k, b in found])
            text = blanked(text, found)
            words = list(set(plain_words(text.encode())))
            codes = _codes(words)
            places = {words[i]: (int(codes[i : i + 1].view(np.int64)[0]), []) for i in np.flatnonzero(in_filter(known.value, codes)).tolist()}
            for m in WORD.finditer(text) if places else ():
                if own := places.get(m[0].encode().lower()):
                    own[1].append({"start": m.start(), "end": m.end()})
            mentions.append([{"term": term, "places": own} for term, own in places.values()])
        return {"found": pa.array(spans, SPAN_TYPE), "mentions": pa.array(mentions, MENTION_TYPE)}

    rows = cut_lineage(map_texts(docs, scan, f"found {FOUND}, mentions {MENTION}", ["doc_id"])).withColumn("row", F.monotonically_increasing_id())
    span = lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index("term")).alias("order"), F.lit("term").alias("kind"), s["end"].alias("end"))
    terms = (
        rows.select("row", F.inline("mentions")).join(telling, "term")
        .groupBy("row").agg(F.flatten(F.collect_list(F.transform("places", span))).alias("terms"))
    )
    return rows.select("row", "doc_id", "found").join(terms, "row", "left").select(
        "doc_id", F.array_sort(F.concat("found", F.coalesce("terms", F.array().cast(FOUND)))).alias("found")
    )


def sanitised(docs: DataFrame, threshold: float = 0.9, min_docs: int = 3) -> DataFrame:
    """document (the input row), doc_id and clean_text, in which every find is made general.

    A value becomes its kind in brackets, a telling word becomes ``[word]``.  Finds that
    overlap are replaced together.  Rows without a doc_id get a clean_text of null, as their
    finds cannot be told apart.
    """
    def replace(texts: list[bytes], finds: list[list[dict]]) -> list[str]:
        out = []
        for text, found in zip(map(bytes.decode, texts), finds):
            parts, done = [], 0
            for find in found or []:
                if find["start"] >= done:
                    parts += [text[done : find["start"]], "[word]" if find["kind"] == "term" else f"[{find['kind']}]"]
                done = max(done, find["end"])
            out.append("".join([*parts, text[done:]]))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                clean = replace(utf8_texts(part), part.column("found").to_pylist())
                clean = [None if i is None else text for i, text in zip(part.column("doc_id").to_pylist(), clean)]
                yield pa.RecordBatch.from_arrays([part.column("document"), part.column("doc_id"), pa.array(clean, pa.string())], ["document", "doc_id", "clean_text"])

    finds = find_personal_data(docs, threshold, min_docs).where("doc_id is not null and size(found) > 0").dropDuplicates(["doc_id"])
    rows = packed(docs).join(finds, "doc_id", "left").select("document", "doc_id", "found")
    return rows.mapInArrow(run, f"document {rows.schema['document'].dataType.simpleString()}, doc_id {rows.schema['doc_id'].dataType.simpleString()}, clean_text string")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the values, and all finds."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    text = lambda finds: F.array_join(F.transform(finds, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = text(F.filter("found", lambda s: s["kind"] != "term"))
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(base.cast("binary"), 256).alias("base_sha256"), text(F.col("found")).alias("spans"))
