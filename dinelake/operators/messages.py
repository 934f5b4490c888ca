"""Keyword rules over tables of chat messages: routing, request types, ids, tags and history.

All rules are column expressions (substring tests, regular expressions and
higher-order array functions), so a table of messages is answered in one pass
inside the JVM.  None of them calls a language model; ``route_by_reply`` reads what one
has replied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelake import rules
from dinelake.functions import replies as J
from dinelake.functions.ranking import attach_scalar, row_number_within

RECOMMENDATION, ANALYSIS, PROFILE, COMPLEX, CHAT = "recommendation", "analysis", "profile", "complex", "chat"
INTENTS = (RECOMMENDATION, ANALYSIS, PROFILE, COMPLEX, CHAT)


def user_turns(turns: DataFrame) -> DataFrame:
    """Distinct ``(thread_id, turn)`` user messages with ``text``: the content, NULL as empty."""
    return (turns.where(F.col("role") == "user")
                 .dropDuplicates(["thread_id", "turn"])
                 .select("thread_id", "turn", F.coalesce(F.col("content"), F.lit("")).alias("text")))


def _any_in(text: Column, words: Sequence[str]) -> Column:
    return F.exists(F.array(*[F.lit(w) for w in words]), lambda w: F.contains(text, w))


def route_text(text: Column, recommend_words: Sequence[str] = tuple(rules.INTENT_RECOMMEND_WORDS),
               analysis_words: Sequence[str] = tuple(rules.INTENT_ANALYSIS_WORDS),
               profile_words: Sequence[str] = tuple(rules.INTENT_PROFILE_WORDS)) -> tuple[Column, Column]:
    """Intent (recommendation, analysis, profile, complex or chat) and route of a text.

    Recommend words together with analysis or profile words make it complex, routed
    to every flagged class; otherwise the first flagged class; else chat with no route.
    """
    low = F.lower(text)
    rec, ana, pro = _any_in(low, recommend_words), _any_in(low, analysis_words), _any_in(low, profile_words)
    flagged = F.array_compact(F.array(F.when(rec, F.lit(RECOMMENDATION)), F.when(ana, F.lit(ANALYSIS)),
                                      F.when(pro, F.lit(PROFILE))))
    intent = (F.when(rec & (ana | pro), F.lit(COMPLEX))
               .when(rec, F.lit(RECOMMENDATION)).when(ana, F.lit(ANALYSIS)).when(pro, F.lit(PROFILE))
               .otherwise(F.lit(CHAT)))
    return intent, F.when(rec, flagged).otherwise(F.slice(flagged, 1, 1))


def classify_intent(messages: DataFrame, **words: Sequence[str]) -> DataFrame:
    """Intent and route of each message; ``words`` replaces the word lists of ``route_text``."""
    intent, route = route_text(F.col("text"), **words)
    return messages.select("thread_id", "turn", intent.alias("intent"), route.alias("route"))


def route_by_reply(messages: DataFrame, replies: DataFrame, intents: Sequence[str] = INTENTS) -> DataFrame:
    """Intent and route of each message from a model's ``reply``, else from the keyword rules.

    A reply counts if it holds a JSON object with ``intent``, one of ``intents``, and ``agents``,
    a list of texts, in a code fence or amid prose or alone.  Either key may be missing or null:
    then the intent is chat, or the route is empty.  ``decided_by`` tells what was followed:
    ``reply`` or ``keywords``.
    """
    answer = J.json_object(F.col("reply"), "intent", "agents")
    read = replies.select(
        "thread_id", "turn", F.coalesce(F.try_variant_get(answer, "$.intent", "string"), F.lit(CHAT)).alias("told"),
        F.coalesce(F.try_variant_get(answer, "$.agents", "array<string>"), F.array().cast("array<string>")).alias("agents"),
        F.coalesce(J.kind_of(answer, "intent"), F.lit("STRING")).alias("intent_kind"),
        F.coalesce(J.kind_of(answer, "agents"), F.lit("ARRAY<STRING>")).alias("agents_kind"), answer.isNotNull().alias("found"))
    usable = read.where(F.col("found") & F.col("told").isin(*intents) & (F.col("intent_kind") == "STRING")
                        & F.col("agents_kind").isin("ARRAY<STRING>", "ARRAY<VOID>")).dropDuplicates(["thread_id", "turn"])
    intent, route = route_text(F.col("text"))
    by_reply = F.col("told").isNotNull()
    return messages.join(usable, ["thread_id", "turn"], "left").select(
        "thread_id", "turn", F.coalesce("told", intent).alias("intent"), F.when(by_reply, F.col("agents")).otherwise(route).alias("route"),
        F.when(by_reply, F.lit("reply")).otherwise(F.lit("keywords")).alias("decided_by"))


def request_types(rule_lists: DataFrame) -> DataFrame:
    """One row holding every request type as ``(rule_order, rule_key, keywords)``, lowercased and distinct."""
    types = rule_lists.where(F.col("rule_set") == "request_type").select(
        F.struct("rule_order", "rule_key",
                 F.array_distinct(F.transform("entries", lambda e: F.lower(e))).alias("keywords")).alias("t"))
    return types.agg(F.collect_list("t").alias("_types"))


def score_request_type(messages: DataFrame, rule_lists: DataFrame) -> DataFrame:
    """The request type with the most keyword hits (ties: smaller rule order); NULL and 0 without hits."""
    low = F.lower(F.col("text"))
    scored = attach_scalar(messages, request_types(rule_lists)).select(
        "thread_id", "turn",
        F.array_max(F.transform("_types", lambda t: F.struct(
            F.size(F.filter(t["keywords"], lambda k: F.contains(low, k))).alias("hits"),
            (-t["rule_order"]).alias("neg_order"), t["rule_key"].alias("rule_key")))).alias("best"))
    hits = F.coalesce(F.col("best.hits"), F.lit(0))
    return scored.select("thread_id", "turn",
                         F.when(hits > 0, F.col("best.rule_key")).alias("request_type"),
                         hits.cast("int").alias("hits"))


def extract_user_id(messages: DataFrame, patterns: Sequence[str] = tuple(rules.USER_ID_PATTERNS),
                    default: str = rules.DEFAULT_USER) -> DataFrame:
    """The first capture of the first pattern that matches (case-insensitive, Unicode word
    characters), else ``default``."""
    found = [F.nullif(F.regexp_extract(F.col("text"), "(?iU)" + p, 1), F.lit("")) for p in patterns]
    return messages.select("thread_id", "turn", F.coalesce(*found, F.lit(default)).alias("user_id"))


def _first_label(text: Column, table: Sequence[tuple[str, Sequence[str]]]) -> Column:
    expr = None
    for label, words in table:
        cond = _any_in(text, words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def extract_tags(messages: DataFrame,
                 cuisines: Sequence[tuple[str, Sequence[str]]] = tuple(rules.TEXT_CUISINES),
                 price_ranges: Sequence[tuple[str, Sequence[str]]] = tuple(rules.TEXT_PRICE_RANGES)) -> DataFrame:
    """First cuisine and first price range (declared order) named in the text; defaults only when both are missing."""
    text = F.col("text")
    cuisine, price = _first_label(text, cuisines), _first_label(text, price_ranges)
    neither = cuisine.isNull() & price.isNull()
    return messages.select(
        "thread_id", "turn",
        F.when(neither, F.lit(rules.DEFAULT_CUISINE)).otherwise(cuisine).alias("cuisine"),
        F.when(neither, F.lit(rules.DEFAULT_PRICE_RANGE)).otherwise(price).alias("price_range"))


def conversation_context(turns: DataFrame, n: int = 8, width: int = 150) -> DataFrame:
    """Each user message prefixed with its thread's previous ``n`` messages as labelled lines.

    Messages are numbered within their thread by a distributed sort (a long thread
    spans several tasks), then every message is offered to the ``n`` messages after
    it and joined to them on (thread, position), so each message gathers at most
    ``n`` history lines.
    """
    rows = turns.dropDuplicates(["thread_id", "turn"]).select(
        "thread_id", "turn", "role", F.coalesce(F.col("content"), F.lit("")).alias("text"))
    numbered = row_number_within(rows, ["thread_id"], [F.col("turn").asc()], "pos")
    label = F.when(F.col("role") == "user", F.lit(rules.HISTORY_USER_LABEL + ": ")) \
        .otherwise(F.lit(rules.HISTORY_OTHER_LABEL + ": "))
    offered = numbered.select(
        "thread_id", F.col("pos").alias("src_pos"),
        F.concat(label, F.substring("text", 1, width)).alias("line"),
        F.explode(F.sequence(F.col("pos") + 1, F.col("pos") + n)).alias("pos"))
    users = numbered.where(F.col("role") == "user")
    history = (users.select("thread_id", "pos").join(offered, ["thread_id", "pos"])
               .groupBy("thread_id", "pos")
               .agg(F.transform(F.array_sort(F.collect_list(F.struct("src_pos", "line"))),
                                lambda s: s["line"]).alias("lines")))
    framed = users.join(history, ["thread_id", "pos"], "left")
    context = F.when(F.col("lines").isNull() | (F.size("lines") == 0), F.col("text")).otherwise(F.concat(
        F.lit(rules.HISTORY_HEADER + "\n"), F.array_join("lines", "\n"),
        F.lit("\n\n" + rules.QUESTION_HEADER + "\n"), F.col("text")))
    return framed.select("thread_id", "turn", context.alias("context"))


def conversation_stats(turns: DataFrame, cleared: DataFrame) -> DataFrame:
    """Active threads and their stored messages, leaving out cleared threads."""
    kept = turns.select("thread_id", "turn").join(cleared.select("thread_id"), "thread_id", "left_anti")
    return kept.agg(F.count_distinct("thread_id").cast("long").alias("active_threads"),
                    F.count_distinct("thread_id", "turn").cast("long").alias("total_messages"))


def tools_used(trace: DataFrame) -> DataFrame:
    """Distinct tools of each request in order of first use (empty when it called none)."""
    calls = (trace.where((F.col("phase") == "tool_call") & F.col("tool_name").isNotNull())
                  .groupBy("request_id", "tool_name").agg(F.min("seq").alias("first_seq")))
    lists = calls.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("first_seq", "tool_name"))),
                    lambda s: s["tool_name"]).alias("tools"))
    requests = trace.select("request_id").distinct()
    return requests.join(lists, "request_id", "left").select(
        "request_id", F.coalesce(F.col("tools"), F.array().cast("array<string>")).alias("tools"))
