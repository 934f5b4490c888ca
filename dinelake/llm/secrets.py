"""Secrets in documents, found through an inverted index of trigrams.

Most rules can only match where certain three-letter sequences stand.  These are derived
from the pattern of the rule, and an index of them tells which documents each rule needs to look at; a rule without any such
sequence looks at all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelake.llm.common import read_table


#: Beyond this many alternatives, optional parts of a pattern add no trigrams of their own.
MOST_ALTERNATIVES = 32


def trigram_query(pattern: str) -> list[list[str]]:
    """Small-letter trigrams that stand in every match: all of at least one of the lists.

    No lists mean that a match need not hold any trigram, so all texts have to be searched;
    this also holds for patterns with syntax that Python's parser does not know.
    """
    try:
        parts = parser.parse(pattern)
    except re.error:
        return []
    found = {trigrams for trigrams, _ in _follow({(frozenset(), "")}, parts)}
    return sorted(sorted(own) for own in found if not any(other < own for other in found)) if frozenset() not in found else []


def _follow(states: set[tuple[frozenset[str], str]], parts: Iterable) -> set[tuple[frozenset[str], str]]:
    """The alternatives (trigrams so far, last two letters) once the parts of a pattern have matched."""
    for kind, value in parts:
        if kind is parser.LITERAL and value < 128:
            longer = [(own, last + chr(value).lower()) for own, last in states]
            states = {(own | {last} if len(last) == 3 else own, last[-2:]) for own, last in longer}
        elif kind is parser.SUBPATTERN:
            states = _follow(states, value[-1])
        elif kind is parser.BRANCH:
            states = set().union(*(_follow(states, branch) for branch in value[1]))
        elif kind in (parser.MAX_REPEAT, parser.MIN_REPEAT, parser.POSSESSIVE_REPEAT) and value[:2] == (0, 1) and len(states) < MOST_ALTERNATIVES:
            states = states | _follow(states, value[2])
        else:
            if kind in (parser.MAX_REPEAT, parser.MIN_REPEAT, parser.POSSESSIVE_REPEAT) and value[0] > 0:
                states = _follow(states, value[2])
            states = {(own, "") for own, _ in states}
    return states


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``pattern`` is a Java regular expression.  A match counts if its ``group`` has ``least``
    characters or more.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0

    def trigrams(self) -> list[list[str]]:
        return trigram_query(self.pattern)


#: A key up to its END line; if that is missing, the BEGIN line and the lines of key text that follow.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----|(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)*+)"
)
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^\s/:@]++:[^\s/:@]++@"),
)


def spans(text: Column, rule: Rule) -> Column:
    """All matches from left to right as an array of start and end, in code points."""
    inner = rule.pattern.replace("(?i)", "")
    flags = "(?is)" if "(?i)" in rule.pattern else "(?s)"
    # Each piece is a stretch without a match and then a match, or the rest of the text.
    pieces = rf"{flags}\G(.*?)({inner}|\z)"
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pieces), F.lit(1)).alias("gap"), F.regexp_extract_all(text, F.lit(pieces), F.lit(2)).alias("match"))
    nothing = F.array().cast("array<struct<start: int, end: int>>")

    def follow(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["match"])
        counts = F.char_length(piece["match"]) > 0
        if rule.least:
            counts = counts & (F.char_length(F.regexp_extract(piece["match"], rule.pattern, rule.group)) >= rule.least)
        more = F.when(counts, F.concat(state["found"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(state["found"])
        return F.struct(end.alias("at"), more.alias("found"))

    first = F.struct(F.lit(0).alias("at"), nothing.alias("found"))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.aggregate(found, first, follow)["found"]).otherwise(nothing)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: trigram and row for every document (row, text) that holds the trigram."""
    lower = F.lower(F.col("text"))
    held = F.array_compact(F.array(*(F.when(F.contains(lower, F.lit(t)), F.lit(t)) for t in trigrams)))
    return docs.select("row", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """For each row with candidates the kinds (an array) whose trigram query it meets."""
    def met(rule: Rule) -> Column:
        every = (reduce(Column.__and__, (F.bool_or(F.col("trigram") == t) for t in query)) for query in rule.trigrams())
        return F.when(reduce(Column.__or__, every), F.lit(rule.kind))

    return index.groupBy("row").agg(F.array_compact(F.array(*map(met, rules))).alias("kinds")).where(F.size("kinds") > 0)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and secrets, an array of kind, start and end (exclusive) in code points.

    The matches of each rule do not overlap; those of different rules may.  They are listed
    by start and then in the order of the rules.  A null text is empty.  Rows with the same
    doc_id and text share their candidates.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.struct(F.coalesce(F.col("doc_id"), F.lit(-1)).alias("id"), F.xxhash64("text").alias("hash")))
    indexed = tuple(rule for rule in rules if rule.trigrams())
    trigrams = sorted({t for rule in indexed for query in rule.trigrams() for t in query})
    if indexed:
        rows = rows.join(candidates(postings(rows, trigrams), indexed), "row", "left")
    else:
        rows = rows.withColumn("kinds", F.array().cast("array<string>"))
    def matches(order: int, rule: Rule) -> Column:
        own = spans(F.col("text"), rule)
        if rule in indexed:
            own = F.when(F.array_contains("kinds", rule.kind), own)
        label = lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), s["end"].alias("end"))
        return F.coalesce(F.transform(own, label), F.array().cast("array<struct<start: int, order: int, kind: string, end: int>>"))

    return rows.select("doc_id", F.array_sort(F.concat(*(matches(order, rule) for order, rule in enumerate(rules)))).alias("secrets"))


def listed(secrets: Column) -> Column:
    """Matches as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest for the three main kinds, and all matches."""
    found = find_secrets(read_table(spark, source_dir, "documents"))
    main = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = listed(F.filter("secrets", lambda s: s["kind"].isin(*main)))
    return found.select("doc_id", *map(count, main), F.sha2(base.cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
