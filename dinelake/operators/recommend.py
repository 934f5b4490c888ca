"""Recommenders over whole tables of users and requests.

* collaborative filtering: cosine similarity between users' interaction vectors,
  the five nearest other users (zero-similarity users included as padding), their
  strongest merchants minus what the user already has, in popularity order;
* popularity: the global top merchants by score, then orders;
* tags: cuisine keywords matched in merchant names plus a price band on average
  order amount, with fallbacks to all merchants;
* merging of several lists per user, one item per merchant name.

Lists are rows ``(list key, rank, merchant columns, strategy)``.  No step collects
a table to the driver or builds all pairs of a group: similarity pairs start from
the requesting users' rows only, and every fallback list is a bounded top-n joined
on an equality key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinelake import rules
from dinelake.functions.numeric import count_ratio
from dinelake.functions.ranking import attach_scalar, global_row_number, top_k_per_group
from dinelake.operators.neighbours import all_cosines, closest_first, nearest
from dinelake.operators.reports import popularity_order
from dinelake.session import computed_once

MERCHANT_COLUMNS = ["merchant_id", "merchant_name", "area", "score", "total_orders", "avg_order_amount"]
LIST_COLUMNS = ["rank", *MERCHANT_COLUMNS, "strategy"]
COLLABORATIVE, POPULAR, TAGS = "collaborative", "popular", "tags"



def merchant_table(merchant_stats: DataFrame) -> DataFrame:
    """The merchant columns the recommenders show, one row per merchant."""
    return merchant_stats.select(*MERCHANT_COLUMNS)


# ---------------------------------------------------------------- collaborative filtering

def interaction_matrix(interactions: DataFrame) -> DataFrame:
    """Sparse ``(user_id, merchant_id, weight)``: the mean interaction count of each present pair."""
    return (interactions.groupBy("user_id", "merchant_id")
                        .agg(F.avg(F.col("interaction_count").cast("double")).alias("weight")))


def targets_in_matrix(targets: DataFrame, matrix: DataFrame) -> DataFrame:
    ids = targets.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return ids.join(matrix.select("user_id").distinct().hint("merge"), "user_id", "left_semi")


def user_codes(matrix: DataFrame) -> DataFrame:
    """``(user_id, uid)``: a dense integer per distinct user, in user-id order.

    Pair work runs on these integers instead of text ids (about three times faster to
    join and aggregate); since codes follow id order, "larger id" is "larger code".
    """
    return global_row_number(matrix.select("user_id").distinct(), [F.col("user_id").asc()], "uid")


def _encode(matrix: DataFrame, codes: DataFrame) -> DataFrame:
    return matrix.join(codes.hint("merge"), "user_id").select(F.col("uid").alias("a"), F.col("merchant_id").alias("feature"), "weight")


def _target_codes(targets: DataFrame, codes: DataFrame) -> DataFrame:
    ids = targets.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return ids.join(codes.hint("merge"), "user_id").select(F.col("uid").alias("a"))


def _decode(df: DataFrame, codes: DataFrame, code_col: str, id_col: str) -> DataFrame:
    names = codes.select(F.col("uid").alias(code_col), F.col("user_id").alias(id_col))
    return df.join(names.hint("merge"), code_col).drop(code_col)


def user_similarity(matrix: DataFrame, targets: DataFrame) -> DataFrame:
    """Cosine similarity of each target user to every other user sharing a merchant.

    There is a row for each such pair, so the result may grow with the square of the users;
    the pairs are made where they are read and never shuffled.  Weights are counts (or their
    means), so double products sum exactly in any order for whole counts; the cosine is
    rounded to 14 places, which keeps it repeatable and symmetric.
    """
    matrix = computed_once(matrix)
    codes = user_codes(matrix)
    cells = matrix.join(codes.hint("merge"), "user_id").select(
        F.col("uid").alias("a"), F.col("merchant_id").alias("feature"), "weight", F.col("user_id").alias("name"))
    return all_cosines(cells, _target_codes(targets, codes)).withColumnsRenamed({"name": "user_id", "other": "other_user_id"})


def similar_users(matrix: DataFrame, targets: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most similar other users of each target, ties to the larger user id.

    Users sharing no merchant have similarity 0 and still fill the list.  Instead
    of pairing every target with every user, the ``k + 1`` largest user ids are
    added as zero-similarity candidates: at most ``p`` of them are real neighbours
    and one is the target itself, so a target with ``p`` positive neighbours always
    finds the ``k - p`` zero-similarity users it needs among them.  Only the final
    rows are turned back into user ids.
    """
    codes = user_codes(matrix)
    target_codes = _target_codes(targets, codes)
    order = closest_first()
    best = nearest(_encode(matrix, codes), target_codes, k)
    padding = codes.orderBy(F.col("uid").desc()).limit(k + 1).agg(F.collect_list("uid").alias("_pad"))
    padded = (attach_scalar(target_codes, padding)
              .select("a", F.explode("_pad").alias("b"), F.lit(0.0).alias("similarity"))
              .where(F.col("a") != F.col("b")))
    candidates = best.unionByName(padded).groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
    ranked = top_k_per_group(candidates, ["a"], order, k, "neighbour_rank")
    out = _decode(_decode(ranked, codes, "a", "user_id"), codes, "b", "neighbour_id")
    return out.select("user_id", F.col("neighbour_rank").cast("int"), "neighbour_id", "similarity")


def cf_candidates(neighbours: DataFrame, interactions: DataFrame, per_user: int = 10, item: str = "merchant_id") -> DataFrame:
    """Merchants among each neighbour's ``per_user`` strongest interaction rows, minus the target's own.

    ``item`` is the column of ``interactions`` that names the merchants in the result; rows without
    it give none.  Merchants travel as one list per user, so neighbours and not their merchants are
    shuffled.  The interactions take many times the size of their file in memory, so they are never broadcast.
    """
    strongest = top_k_per_group(interactions, ["user_id"],
                                [F.col("interaction_count").desc(), F.col("merchant_id").asc()],
                                per_user, "_r").groupBy("user_id").agg(F.collect_set(item).alias("_items"))
    picked = (neighbours.select("user_id", "neighbour_id")
              .join(strongest.withColumnRenamed("user_id", "neighbour_id").hint("merge"), "neighbour_id")
              .groupBy("user_id").agg(F.flatten(F.collect_list("_items")).alias("_picked")))
    seen = interactions.groupBy("user_id").agg(F.collect_set(item).alias("_seen"))
    left = F.when(F.col("_seen").isNull(), F.array_distinct("_picked")).otherwise(F.array_except("_picked", "_seen"))
    return picked.join(seen.hint("merge"), "user_id", "left").select("user_id", F.explode(left).alias(item))


def recommend_popular(merchants: DataFrame, n: int = 5) -> DataFrame:
    """The global top ``n`` merchants in popularity order; ``user_id`` is NULL."""
    top = merchants.select(*MERCHANT_COLUMNS).orderBy(*popularity_order()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*popularity_order())).cast("int"))
    return ranked.select(F.lit(None).cast("string").alias("user_id"), *LIST_COLUMNS[:-1],
                         F.lit(POPULAR).alias("strategy"))


def _popular_for(keys: DataFrame, merchants: DataFrame, n: int) -> DataFrame:
    """The popular list attached to every row of ``keys`` (a broadcast of at most ``n`` rows)."""
    top = recommend_popular(merchants, n).drop("user_id")
    packed = top.agg(F.collect_list(F.struct(*LIST_COLUMNS)).alias("_items"))
    return (attach_scalar(keys, packed)
            .select(*keys.columns, F.explode("_items").alias("_it"))
            .select(*keys.columns, "_it.*"))


def lists_from_neighbours(neighbours: DataFrame, interactions: DataFrame, merchants: DataFrame,
                          n: int = 5, per_user: int = 10) -> DataFrame:
    """Each user's first ``n`` candidate merchants in popularity order.

    Candidates are told apart by their place in that order; only the listed ones are looked up.
    """
    placed = global_row_number(merchants.select(*MERCHANT_COLUMNS), popularity_order(), "_place")
    known = interactions.select("user_id", "merchant_id", "interaction_count").join(
        placed.select("merchant_id", "_place"), "merchant_id", "left")
    ranked = top_k_per_group(cf_candidates(neighbours, known, per_user, "_place"), ["user_id"], [F.col("_place")], n, "rank")
    return ranked.join(placed, "_place").select(
        "user_id", F.col("rank").cast("int"), *MERCHANT_COLUMNS, F.lit(COLLABORATIVE).alias("strategy"))


def recommend_cf(targets: DataFrame, interactions: DataFrame, merchants: DataFrame,
                 n: int = 5, k: int = 5, per_user: int = 10) -> DataFrame:
    """Collaborative lists for every distinct target user; popular lists for users without history.

    A known user's candidates are ordered by popularity, not by similarity; a
    known user without candidates gets no rows.
    """
    matrix = computed_once(interaction_matrix(interactions))
    ids = computed_once(targets.select("user_id").where(F.col("user_id").isNotNull()).distinct())
    known = computed_once(targets_in_matrix(ids, matrix))
    cf = lists_from_neighbours(similar_users(matrix, known, k), interactions, merchants, n, per_user)
    unknown = ids.join(known.hint("merge"), "user_id", "left_anti")
    popular = _popular_for(unknown, merchants, n)
    return cf.unionByName(popular.select(*cf.columns))


# ---------------------------------------------------------------- tags

def cuisine_keywords(tags: DataFrame, lexicon: dict[str, list[str]] | None = None) -> DataFrame:
    """``(cuisine_tag, keyword)`` for each distinct non-empty tag: its lexicon words, else the tag itself."""
    lexicon = rules.CUISINE_NAME_KEYWORDS if lexicon is None else lexicon
    lex = F.create_map(*[x for tag, words in lexicon.items()
                         for x in (F.lit(tag), F.array(*[F.lit(w) for w in words]))])
    distinct = tags.select("cuisine_tag").where(F.col("cuisine_tag") != "").distinct()
    words = F.coalesce(F.element_at(lex, F.col("cuisine_tag")), F.array(F.col("cuisine_tag")))
    return distinct.select("cuisine_tag", F.explode(words).alias("keyword"))


def name_keyword_matches(keywords: DataFrame, merchants: DataFrame) -> DataFrame:
    """``(cuisine_tag, merchant_id)`` where the merchant name contains a keyword, ignoring case.

    Each lowered name is cut into its substrings of the keyword lengths in use and
    joined to the lowered keywords on equality, an exact containment test that runs
    as a hash join instead of comparing every tag with every merchant.
    """
    kw = keywords.select("cuisine_tag", F.lower("keyword").alias("kw")).where(F.length("kw") > 0)
    lengths = kw.agg(F.collect_set(F.length("kw")).alias("_lens"))
    named = merchants.select("merchant_id", F.lower("merchant_name").alias("_name")) \
        .where(F.col("_name").isNotNull())
    subs = attach_scalar(named, lengths).select(
        "merchant_id",
        F.explode(F.flatten(F.transform(
            "_lens",
            lambda n: F.transform(
                F.when(F.length("_name") >= n, F.sequence(F.lit(1), F.length("_name") - n + 1))
                 .otherwise(F.array().cast("array<int>")),
                lambda i: F.substring("_name", i, n)))))
        .alias("kw"))
    subs = subs.where(F.col("kw") != "")
    return kw.join(subs.distinct(), "kw").select("cuisine_tag", "merchant_id").distinct()


def price_band(col: Column) -> Column:
    """Band of an average order amount: budget below 50, mid-range below 100, premium from 100."""
    return (F.when(col < rules.PRICE_BAND_LOW, rules.BUDGET)
             .when(col < rules.PRICE_BAND_HIGH, rules.MID_RANGE)
             .otherwise(rules.PREMIUM))


def filtering_band(price_tag: Column) -> Column:
    """The price tag when it names a band, else NULL (no price filter)."""
    return F.when(price_tag.isin(rules.BUDGET, rules.MID_RANGE, rules.PREMIUM), price_tag)


def tag_lists(pairs: DataFrame, merchants: DataFrame, n: int = 5,
              lexicon: dict[str, list[str]] | None = None) -> DataFrame:
    """Top ``n`` merchants for each distinct ``(cuisine_tag, price_tag)`` pair, with fallbacks.

    (1) A non-empty cuisine tag keeps merchants whose name contains one of its
    keywords, unless none does.  (2) A band price tag keeps merchants in that band
    of average order amount.  (3) If nothing is left, all merchants.  (4) Popularity
    order.
    """
    key = ["cuisine_tag", "price_tag"]
    m = merchants.select(*MERCHANT_COLUMNS).withColumn("_band", price_band(F.col("avg_order_amount")))
    pairs = pairs.select(*key).distinct().withColumn("_filter", filtering_band(F.col("price_tag")))
    matches = name_keyword_matches(cuisine_keywords(pairs, lexicon), merchants)
    matched_tags = matches.select("cuisine_tag").distinct().withColumn("_has", F.lit(True))
    pairs = pairs.join(matched_tags, "cuisine_tag", "left") \
        .withColumn("_has", F.coalesce(F.col("_has"), F.lit(False)))

    # Pairs whose cuisine matched: the matched merchants in the price band.
    tagged = (pairs.where("_has").join(matches, "cuisine_tag")
                   .join(m, "merchant_id")
                   .where(F.col("_filter").isNull() | (F.col("_band") == F.col("_filter"))))
    tagged_top = top_k_per_group(tagged, key, popularity_order(), n, "rank")

    # Pairs without a usable cuisine: all merchants in the price band (a bounded top-n per band).
    band_top = top_k_per_group(m, ["_band"], popularity_order(), n, "rank") \
        .withColumnRenamed("_band", "_filter")
    untagged = pairs.where(~F.col("_has")).join(band_top, "_filter")

    # Pairs left with nothing (no band, empty band, or matches outside the band): all merchants.
    chosen = tagged_top.select(*key, *LIST_COLUMNS[:-1]).unionByName(untagged.select(*key, *LIST_COLUMNS[:-1]))
    answered = chosen.select(*key).distinct()
    empty = pairs.join(answered, pairs["cuisine_tag"].eqNullSafe(answered["cuisine_tag"])
                       & pairs["price_tag"].eqNullSafe(answered["price_tag"]), "left_anti")
    fallback = _popular_for(empty.select(*key), merchants, n).select(*key, *LIST_COLUMNS[:-1])
    return chosen.unionByName(fallback).withColumn("strategy", F.lit(TAGS))


def join_on_tags(left: DataFrame, lists: DataFrame) -> DataFrame:
    """Rows of ``left`` paired with the list of their (cuisine_tag, price_tag), NULL-safe."""
    right = lists.withColumnRenamed("cuisine_tag", "_c").withColumnRenamed("price_tag", "_p")
    cond = left["cuisine_tag"].eqNullSafe(right["_c"]) & left["price_tag"].eqNullSafe(right["_p"])
    return left.join(right, cond).drop("_c", "_p")


def recommend_by_tags(requests: DataFrame, merchants: DataFrame, n: int = 5,
                      lexicon: dict[str, list[str]] | None = None) -> DataFrame:
    """Tag-based top ``n`` per distinct request (see ``tag_lists``).

    Results depend only on the (cuisine, price) tag pair, so they are computed once
    per distinct pair and joined back to the requests.
    """
    reqs = requests.select("request_id", "user_id", "cuisine_tag", "price_tag").dropDuplicates(["request_id"])
    lists = tag_lists(reqs, merchants, n, lexicon)
    return join_on_tags(reqs, lists).select("request_id", "user_id", F.col("rank").cast("int"),
                                            *MERCHANT_COLUMNS, "strategy")


# ---------------------------------------------------------------- merging and display

def merge_recommendations(cf_lists: DataFrame, tag_lists: DataFrame, n: int = 10) -> DataFrame:
    """Per user: the collaborative list, then each request's tag list in request order, one item
    per merchant name (first kept), stable-sorted by score and cut to ``n``.

    ``unique_count`` is the number of items kept before the cut.
    """
    cf = cf_lists.select("user_id", F.lit(0).alias("_list"), F.lit(0).cast("long").alias("_req"),
                         "rank", "merchant_id", "merchant_name", "score", "strategy")
    tags = tag_lists.where(F.col("user_id").isNotNull()).select(
        "user_id", F.lit(1).alias("_list"), F.col("request_id").alias("_req"),
        "rank", "merchant_id", "merchant_name", "score", "strategy")
    items = cf.unionByName(tags)
    first = (items.groupBy("user_id", "merchant_name")
                  .agg(F.min(F.struct("_list", "_req", "rank", "merchant_id", "score", "strategy"))
                       .alias("it"))
                  .select("user_id", "merchant_name", "it.*"))
    counted = first.withColumn("unique_count", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
    top = top_k_per_group(counted, ["user_id"],
                          [F.col("score").desc_nulls_last(), F.col("_list"), F.col("_req"), F.col("rank")],
                          n, "merged_rank")
    return top.select(
        "user_id", F.col("merged_rank").cast("int"), "merchant_id", "merchant_name", "score",
        "strategy", F.col("unique_count").cast("long"))


def reason(strategy: Column, cuisine: Column, price: Column) -> Column:
    tags = F.format_string(rules.REASON_TAGS.replace("{cuisine}", "%s").replace("{price}", "%s"),
                           F.coalesce(cuisine, F.lit("")), F.coalesce(price, F.lit("")))
    return (F.when(strategy == COLLABORATIVE, F.lit(rules.REASON_COLLABORATIVE))
             .when(strategy == POPULAR, F.lit(rules.REASON_POPULAR))
             .when(strategy == TAGS, tags))


def explain_recommendations(cf_lists: DataFrame, tag_lists: DataFrame, requests: DataFrame) -> DataFrame:
    """Display rows with a per-strategy reason and the size of each list.

    Collaborative and popular lists are keyed by user id, tag lists by request id.
    """
    tags_of = requests.select("request_id", "cuisine_tag", "price_tag").dropDuplicates(["request_id"])
    cf = cf_lists.select(F.col("user_id").alias("list_key"), "strategy", "rank", *MERCHANT_COLUMNS,
                         F.lit(None).cast("string").alias("cuisine_tag"),
                         F.lit(None).cast("string").alias("price_tag"))
    tg = tag_lists.join(tags_of, "request_id").select(
        F.col("request_id").cast("string").alias("list_key"), "strategy", "rank", *MERCHANT_COLUMNS,
        "cuisine_tag", "price_tag")
    out = cf.unionByName(tg).withColumn("total_found", F.count(F.lit(1)).over(Window.partitionBy("list_key", "strategy")))
    return out.select("list_key", "strategy", F.col("rank").cast("int"), "merchant_name", "score",
                      "total_orders", "avg_order_amount", "area",
                      reason(F.col("strategy"), F.col("cuisine_tag"), F.col("price_tag"))
                      .alias("recommendation_reason"),
                      F.col("total_found").cast("long"))


def recommend_for_requests(requests: DataFrame, known_users: DataFrame, interactions: DataFrame,
                           merchants: DataFrame, n: int = 5) -> DataFrame:
    """Answer every distinct request: known users get their collaborative list, others a tag list."""
    reqs = computed_once(requests.select("request_id", "user_id", "cuisine_tag", "price_tag")
                         .where(F.col("request_id").isNotNull()).dropDuplicates(["request_id"]))
    known_ids = known_users.select("user_id").distinct()
    by_user = computed_once(reqs.join(known_ids, "user_id", "left_semi"))
    by_tags = reqs.join(by_user.select("request_id"), "request_id", "left_anti")
    cf = recommend_cf(by_user.select("user_id"), interactions, merchants, n)
    cf_rows = by_user.join(cf, "user_id").select("request_id", "user_id", *LIST_COLUMNS,
                                                 "cuisine_tag", "price_tag")
    tag_rows = recommend_by_tags(by_tags, merchants, n).join(
        by_tags.select("request_id", "cuisine_tag", "price_tag"), "request_id") \
        .select("request_id", "user_id", *LIST_COLUMNS, "cuisine_tag", "price_tag")
    out = cf_rows.unionByName(tag_rows).withColumn("total_found", F.count(F.lit(1)).over(Window.partitionBy("request_id")))
    return out.select("request_id", "user_id", F.col("rank").cast("int"), *MERCHANT_COLUMNS, "strategy",
                      reason(F.col("strategy"), F.col("cuisine_tag"), F.col("price_tag"))
                      .alias("recommendation_reason"),
                      F.col("total_found").cast("long"))


def interaction_pivot(matrix: DataFrame, top: DataFrame) -> DataFrame:
    """Dense weight arrays of every matrix user over the ranked ``top`` merchants (0 where absent)."""
    size = top.agg(F.count(F.lit(1)).alias("_n"))
    cells = matrix.join(F.broadcast(top.select("merchant_id", "rank")), "merchant_id") \
        .groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("rank", "weight"))).alias("_m"))
    users = matrix.select("user_id").distinct().join(cells, "user_id", "left")
    users = attach_scalar(users, size)
    weights = F.transform(F.sequence(F.lit(1), F.col("_n").cast("int")),
                          lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0)))
    return users.select("user_id", F.when(F.col("_n") > 0, weights)
                        .otherwise(F.array().cast("array<double>")).alias("weights"))


def recommend_for_messages(types: DataFrame, user_ids: DataFrame, tags: DataFrame,
                           interactions: DataFrame, merchants: DataFrame, n: int = 5) -> DataFrame:
    """Answer each message with the recommender its request type names.

    ``collaborative`` uses the message's user id (an unknown id gets the popular
    list), ``by_tags`` its cuisine and price range, ``popular`` the global list;
    other types get no rows.  The messages are read several times and never broadcast,
    however well their file compresses.
    """
    key = ["thread_id", "turn"]
    typed = types.select(*key, "request_type")
    collab = typed.where(F.col("request_type") == COLLABORATIVE).join(user_ids.select(*key, "user_id").hint("merge"), key)
    cf = recommend_cf(collab.select("user_id"), interactions, merchants, n)
    cf_rows = collab.hint("merge").join(cf, "user_id")
    by_tags = typed.where(F.col("request_type") == "by_tags").join(
        tags.select(*key, F.col("cuisine").alias("cuisine_tag"), F.col("price_range").alias("price_tag")).hint("merge"), key)
    tag_rows = join_on_tags(by_tags.hint("merge"), tag_lists(by_tags, merchants, n))
    popular = _popular_for(typed.where(F.col("request_type") == POPULAR), merchants, n)
    cols = [*key, "request_type", F.col("rank").cast("int").alias("rank"), "merchant_id", "merchant_name",
            "score", "strategy"]
    return cf_rows.select(*cols).unionByName(tag_rows.select(*cols)).unionByName(popular.select(*cols))


def neighbours_of_all(matrix: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` nearest other users (similarity > 0) of every user of the matrix."""
    codes = user_codes(matrix)
    near = nearest(_encode(matrix, codes), codes.select(F.col("uid").alias("a")), k)
    ranked = top_k_per_group(near, ["a"], closest_first(), k, "neighbour_rank")
    out = _decode(_decode(ranked, codes, "a", "user_id"), codes, "b", "neighbour_id")
    return out.select("user_id", F.col("neighbour_rank").cast("int"), "neighbour_id", "similarity")


def similar_merchants(matrix: DataFrame, merchants: DataFrame, k: int = 5) -> DataFrame:
    """For each merchant the ``k`` others whose visitors are most alike, ties to the smaller id.

    Only merchants with a row in ``merchants`` count; repeated rows give their smallest name.
    """
    names = merchants.groupBy("merchant_id").agg(F.min("merchant_name").alias("name"))
    known = matrix.join(names, "merchant_id", "left_semi")
    codes = global_row_number(known.select("merchant_id").distinct(), [F.col("merchant_id").desc()], "code")
    cells = known.join(codes, "merchant_id").select(F.col("code").alias("a"), F.col("user_id").alias("feature"), "weight")
    near = nearest(cells, codes.select(F.col("code").alias("a")), k)
    ranked = top_k_per_group(near, ["a"], closest_first(), k, "rank")
    other = codes.join(names, "merchant_id").select(
        F.col("code").alias("b"), F.col("merchant_id").alias("similar_id"), F.col("name").alias("similar_name"))
    return ranked.join(codes.withColumnRenamed("code", "a"), "a").join(other, "b").select(
        "merchant_id", F.col("rank").cast("int").alias("rank"), "similar_id", "similar_name",
        F.round("similarity", 9).alias("similarity"))


def backtest(lists: DataFrame, popular: DataFrame, training: DataFrame, later: DataFrame) -> DataFrame:
    """How many merchants that users turned to later stood in their lists, for both strategies.

    ``lists`` holds each user's collaborative list and ``popular`` the list that everybody
    gets.  A pair of ``later`` counts if its user is in ``training`` without that merchant.
    """
    pairs = ["user_id", "merchant_id"]
    held = computed_once(later.select(*pairs).distinct().join(training.select("user_id").distinct(), "user_id", "left_semi")
                              .join(training.select(*pairs), pairs, "left_anti"))
    users = held.select("user_id").distinct()
    packed = popular.agg(F.collect_list("merchant_id").alias("_items"))
    offered = (lists.join(users, "user_id", "left_semi").select(F.lit(COLLABORATIVE).alias("strategy"), *pairs)
               .unionByName(attach_scalar(users, packed).select(
                   F.lit(POPULAR).alias("strategy"), "user_id", F.explode("_items").alias("merchant_id"))))
    found = offered.join(held.withColumn("_hit", F.lit(1)), pairs, "left")
    per_user = found.groupBy("strategy", "user_id").agg(F.count(F.lit(1)).alias("n"), F.count("_hit").alias("hit"))
    counts = per_user.groupBy("strategy").agg(F.sum("n").alias("recommended"), F.sum("hit").alias("hits"),
                                              F.count_if(F.col("hit") > 0).alias("users_hit"))
    totals = held.groupBy("user_id").count().agg(
        F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("count"), F.lit(0)).alias("held_out"))
    both = totals.withColumn("strategy", F.explode(F.array(F.lit(COLLABORATIVE), F.lit(POPULAR))))
    whole = both.join(counts, "strategy", "left").fillna(0, ["recommended", "hits", "users_hit"])
    share = lambda part, total: count_ratio(F.col(part), F.col(total), 4)
    return whole.select("strategy", "users", "held_out", "recommended", "hits", "users_hit",
                        share("hits", "recommended").alias("precision"), share("hits", "held_out").alias("recall"),
                        share("users_hit", "users").alias("hit_rate"))
