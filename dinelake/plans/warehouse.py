"""Warehouse jobs: raw tables -> detail layer -> summary snapshots -> mart snapshots.

Every job takes the Spark session and the folder holding the raw tables; the
warehouse folder comes from the session (see ``sources.warehouse.default_root``)
unless given.  Jobs that write return what they wrote, read back from storage,
which also cuts the lineage of long chains.  Rerunning a job, or restarting one
that stopped, replaces the same tables or partitions and ends as one clean run.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelake.operators import detail as D
from dinelake.operators import marts as A
from dinelake.operators import reports
from dinelake.operators import summary as W
from dinelake.schemas import (AREA_BUSINESS, AREA_STATS, BEHAVIOR_WIDE, BUSINESS_OVERVIEW,
                              DIM_MERCHANT, DIM_USER, FACT_BEHAVIOR, MERCHANT_RANKING,
                              MERCHANT_STATS, RECOMMENDATION_INPUT, USER_MERCHANT_MATCH,
                              USER_STATS, USER_VALUE)
from dinelake.sources.warehouse import Warehouse, read_source, source_fingerprint

# Run date stamped on snapshots when a job is not given one.
RUN_DATE = "2026-04-01"

DETAIL, SUMMARY, MARTS = "detail", "summary", "marts"
RAW_TABLES = ["merchant_raw", "user_raw", "behavior_raw"]

SNAPSHOT_SCHEMAS = {
    "merchant_stats": MERCHANT_STATS, "user_stats": USER_STATS, "area_stats": AREA_STATS,
    "user_merchant_match": USER_MERCHANT_MATCH, "merchant_ranking": MERCHANT_RANKING,
    "user_value": USER_VALUE, "area_business": AREA_BUSINESS,
    "recommendation_input": RECOMMENDATION_INPUT, "business_overview": BUSINESS_OVERVIEW,
}
SNAPSHOT_LAYER = {
    "merchant_stats": SUMMARY, "user_stats": SUMMARY, "area_stats": SUMMARY,
    "user_merchant_match": SUMMARY, "merchant_ranking": MARTS, "user_value": MARTS,
    "area_business": MARTS, "recommendation_input": MARTS, "business_overview": MARTS,
}


@dataclass(frozen=True)
class DetailLayer:
    merchants: DataFrame
    users: DataFrame
    fact: DataFrame
    wide: DataFrame


@dataclass(frozen=True)
class SummaryLayer:
    merchant_stats: DataFrame
    user_stats: DataFrame
    area_stats: DataFrame
    match: DataFrame


def detail_from_raw(merchant_raw: DataFrame, user_raw: DataFrame, behavior_raw: DataFrame) -> DetailLayer:
    merchants = D.dim_merchant(merchant_raw)
    users = D.dim_user(user_raw)
    fact = D.fact_behavior(behavior_raw)
    return DetailLayer(merchants, users, fact, D.behavior_wide(fact, users, merchants))


def detail_from_source(spark: SparkSession, source_dir: str,
                       events: DataFrame | None = None) -> DetailLayer:
    """Detail frames over the raw tables of ``source_dir`` (``events`` replaces behavior_raw)."""
    behavior = events if events is not None else read_source(spark, source_dir, "behavior_raw")
    return detail_from_raw(read_source(spark, source_dir, "merchant_raw"),
                           read_source(spark, source_dir, "user_raw"), behavior)


def summary_from_detail(d: DetailLayer, dt: str, pairs: DataFrame | None = None) -> SummaryLayer:
    """The four summaries; with ``pairs`` (stored totals per user, merchant and perhaps day) three
    of them roll up from those instead of each scanning the fact."""
    return SummaryLayer(
        W.merchant_stats(d.merchants, d.fact, dt, pairs), W.user_stats(d.users, d.fact, dt, pairs),
        W.area_stats(d.merchants, d.fact, dt, pairs),
        W.user_merchant_match(d.fact, d.users, d.merchants, d.wide, dt))


def stored_totals(wh: Warehouse, fact: DataFrame, days: list[str] | tuple = ()) -> DataFrame:
    """Write the event totals per day, user and merchant (one pass over the fact) and read them back.

    They replace those of the same days and of ``days``.
    """
    totals = W.day_totals(fact)
    return wh.read_version(wh.write_partitions(totals, SUMMARY, "day_event_totals", rebalance=True, days=days), totals.schema)


def summary_from_source(spark: SparkSession, source_dir: str, dt: str = RUN_DATE,
                        events: DataFrame | None = None) -> SummaryLayer:
    return summary_from_detail(detail_from_source(spark, source_dir, events), dt)


def events_before(spark: SparkSession, source_dir: str, day: str) -> DataFrame:
    """behavior_raw rows whose event time (either stored format) is before ``day``."""
    raw = read_source(spark, source_dir, "behavior_raw")
    when = F.coalesce(F.try_to_timestamp("behavior_time", F.lit("yyyy-MM-dd HH:mm:ss")),
                      F.try_to_timestamp("behavior_time", F.lit("yyyy/MM/dd HH:mm")))
    return raw.where(when < F.lit(day).cast("timestamp"))


# ---------------------------------------------------------------- write helpers

def _snapshot(wh: Warehouse, name: str, df: DataFrame, dt: str) -> DataFrame:
    return wh.read_version(wh.write_snapshot(df, SNAPSHOT_LAYER[name], name), SNAPSHOT_SCHEMAS[name])


def write_detail(wh: Warehouse, d: DetailLayer) -> DetailLayer:
    """Write the four detail tables and return what was written, read back from storage.

    Dimensions are replaced whole, fact and wide table by event date.  The frames hold only
    the rows of this run, not dates that earlier runs stored.
    """
    paths = _concurrently({
        "dim_merchant": lambda: wh.write_table(d.merchants, DETAIL, "dim_merchant"),
        "dim_user": lambda: wh.write_table(d.users, DETAIL, "dim_user"),
        "fact_behavior": lambda: wh.write_partitions(d.fact, DETAIL, "fact_behavior", rebalance=True),
        "behavior_wide": lambda: wh.write_partitions(d.wide, DETAIL, "behavior_wide", rebalance=True),
    })
    schemas = {"dim_merchant": DIM_MERCHANT, "dim_user": DIM_USER, "fact_behavior": FACT_BEHAVIOR, "behavior_wide": BEHAVIOR_WIDE}
    return DetailLayer(*(wh.read_version(paths[name], schema) for name, schema in schemas.items()))


def _concurrently(tasks: dict[str, Callable[[], DataFrame]], workers: int = 4) -> dict[str, DataFrame]:
    """Run independent write jobs from several driver threads so Spark can schedule them together.

    Each task is an idempotent table or snapshot write, so a failure is simply raised
    and a rerun rewrites the same outputs.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def write_summary(wh: Warehouse, s: SummaryLayer, dt: str) -> SummaryLayer:
    out = _concurrently({
        "merchant_stats": lambda: _snapshot(wh, "merchant_stats", s.merchant_stats, dt),
        "user_stats": lambda: _snapshot(wh, "user_stats", s.user_stats, dt),
        "area_stats": lambda: _snapshot(wh, "area_stats", s.area_stats, dt),
        "user_merchant_match": lambda: _snapshot(wh, "user_merchant_match", s.match, dt),
    })
    return SummaryLayer(out["merchant_stats"], out["user_stats"], out["area_stats"], out["user_merchant_match"])


def write_marts(wh: Warehouse, s: SummaryLayer, dt: str) -> dict[str, DataFrame]:
    return _concurrently({
        "merchant_ranking": lambda: _snapshot(wh, "merchant_ranking", A.merchant_ranking(s.merchant_stats, dt), dt),
        "user_value": lambda: _snapshot(wh, "user_value", A.user_value(s.user_stats, s.match, dt), dt),
        "area_business": lambda: _snapshot(wh, "area_business", A.area_business(s.area_stats, dt), dt),
        "recommendation_input": lambda: _snapshot(wh, "recommendation_input",
                                                  A.recommendation_input(s.match, dt), dt),
        "business_overview": lambda: _snapshot(wh, "business_overview",
                                               A.business_overview(s.user_stats, s.merchant_stats, dt), dt),
    })


def _marker(dt: str) -> str:
    return f"layers_{dt}"


def stored_layers(spark: SparkSession, source_dir: str, dt: str = RUN_DATE,
                  warehouse: str | None = None) -> SummaryLayer:
    """The run date's summary snapshots, rebuilt only when the raw files changed since they were stored.

    Jobs that consume the marts call this instead of recomputing the warehouse chain:
    the summaries and marts of ``dt`` are reused when the fingerprint recorded with them
    equals the raw files' current fingerprint, and otherwise built and stored first.
    """
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    fp = source_fingerprint(spark, source_dir, RAW_TABLES)
    if wh.read_marker(_marker(dt)) == fp:
        return SummaryLayer(*[wh.read_snapshot(SUMMARY, n, SNAPSHOT_SCHEMAS[n], dt)
                              for n in ("merchant_stats", "user_stats", "area_stats", "user_merchant_match")])
    d = detail_from_source(spark, source_dir)
    s = write_summary(wh, summary_from_detail(d, dt, stored_totals(wh, d.fact)), dt)
    write_marts(wh, s, dt)
    wh.write_marker(_marker(dt), fp)
    return s


def stored_mart(spark: SparkSession, source_dir: str, name: str, dt: str = RUN_DATE,
                warehouse: str | None = None) -> DataFrame:
    """One mart of ``dt``, current with the raw files (see ``stored_layers``)."""
    stored_layers(spark, source_dir, dt, warehouse)
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    return wh.read_snapshot(SNAPSHOT_LAYER[name], name, SNAPSHOT_SCHEMAS[name], dt)


# ---------------------------------------------------------------- jobs, one per table

def dim_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchant dimension: valid merchant rows with price and score bands."""
    return D.dim_merchant(read_source(spark, source_dir, "merchant_raw"))


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """User dimension: valid user rows with age group and user level."""
    return D.dim_user(read_source(spark, source_dir, "user_raw"))


def fact_behavior(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Validated events, written partitioned by event date (only the dates present are replaced)."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    fact = D.fact_behavior(read_source(spark, source_dir, "behavior_raw"))
    wh.write_partitions(fact, DETAIL, "fact_behavior", rebalance=True)
    return wh.read(DETAIL, "fact_behavior", FACT_BEHAVIOR)


def behavior_wide(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Events joined to both dimensions, written partitioned by event date."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    d = detail_from_source(spark, source_dir)
    wh.write_partitions(d.wide, DETAIL, "behavior_wide", rebalance=True)
    return wh.read(DETAIL, "behavior_wide", BEHAVIOR_WIDE)


def _summary_job(name: str):
    def job(spark: SparkSession, source_dir: str, dt: str = RUN_DATE,
            warehouse: str | None = None) -> DataFrame:
        wh = Warehouse.for_source(spark, source_dir, warehouse)
        s = summary_from_source(spark, source_dir, dt)
        frame = {"merchant_stats": s.merchant_stats, "user_stats": s.user_stats,
                 "area_stats": s.area_stats, "user_merchant_match": s.match}[name]
        return _snapshot(wh, name, frame, dt)
    job.__name__ = name
    job.__doc__ = f"Compute the {name.replace('_', ' ')} summary for run date ``dt`` and write its snapshot."
    return job


merchant_stats = _summary_job("merchant_stats")
user_stats = _summary_job("user_stats")
area_stats = _summary_job("area_stats")
user_merchant_match = _summary_job("user_merchant_match")


def _mart_job(name: str, build):
    def job(spark: SparkSession, source_dir: str, dt: str = RUN_DATE,
            warehouse: str | None = None) -> DataFrame:
        wh = Warehouse.for_source(spark, source_dir, warehouse)
        return _snapshot(wh, name, build(stored_layers(spark, source_dir, dt, warehouse), dt), dt)
    job.__name__ = name
    job.__doc__ = f"Compute the {name.replace('_', ' ')} mart for run date ``dt`` and write its snapshot."
    return job


merchant_ranking = _mart_job("merchant_ranking", lambda s, dt: A.merchant_ranking(s.merchant_stats, dt))
user_value = _mart_job("user_value", lambda s, dt: A.user_value(s.user_stats, s.match, dt))
area_business = _mart_job("area_business", lambda s, dt: A.area_business(s.area_stats, dt))
recommendation_input = _mart_job("recommendation_input", lambda s, dt: A.recommendation_input(s.match, dt))
business_overview = _mart_job(
    "business_overview", lambda s, dt: A.business_overview(s.user_stats, s.merchant_stats, dt))


def business_overview_compat(spark: SparkSession, source_dir: str, dt: str = RUN_DATE) -> DataFrame:
    """Compatibility overview: every value summed over all (user row, merchant row) pairs, so totals
    are multiplied by the number of user rows."""
    s = stored_layers(spark, source_dir, dt)
    return A.business_overview(s.user_stats, s.merchant_stats, dt, compat=True)


# ---------------------------------------------------------------- whole-layer jobs

def build_detail_layer(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the merchant and user dimensions, the fact and the wide table; return the wide rows."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    return write_detail(wh, detail_from_source(spark, source_dir)).wide


def build_summary_layer(spark: SparkSession, source_dir: str, dt: str = RUN_DATE,
                        warehouse: str | None = None) -> DataFrame:
    """Detail layer, then the four summaries as ``dt`` snapshots; return merchant_stats."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    d = write_detail(wh, detail_from_source(spark, source_dir))
    return write_summary(wh, summary_from_detail(d, dt, stored_totals(wh, d.fact)), dt).merchant_stats


def build_mart_layer(spark: SparkSession, source_dir: str, dt: str = RUN_DATE,
                     warehouse: str | None = None) -> DataFrame:
    """Summary snapshots for ``dt`` (built first), then the five marts; return the overview row."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    fp = source_fingerprint(spark, source_dir, RAW_TABLES)
    d = write_detail(wh, detail_from_source(spark, source_dir))
    s = write_summary(wh, summary_from_detail(d, dt, stored_totals(wh, d.fact)), dt)
    out = write_marts(wh, s, dt)["business_overview"]
    wh.write_marker(_marker(dt), fp)
    return out


def refresh(wh: Warehouse, merchant_raw: DataFrame, user_raw: DataFrame, behavior_raw: DataFrame, dt: str) -> dict[str, DataFrame]:
    """Write all layers of ``wh`` for ``dt`` from the raw tables; return the marts."""
    d = write_detail(wh, detail_from_raw(merchant_raw, user_raw, behavior_raw))
    return write_marts(wh, write_summary(wh, summary_from_detail(d, dt, stored_totals(wh, d.fact)), dt), dt)


def warehouse_refresh(spark: SparkSession, source_dir: str, dt: str = RUN_DATE,
                      warehouse: str | None = None) -> DataFrame:
    """Raw tables to detail, summary and mart layers for ``dt``; return the merchant ranking."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    fp = source_fingerprint(spark, source_dir, RAW_TABLES)
    out = refresh(wh, *(read_source(spark, source_dir, name) for name in RAW_TABLES), dt)["merchant_ranking"]
    wh.write_marker(_marker(dt), fp)
    return out


def advance(wh: Warehouse, raw: tuple[DataFrame, DataFrame], events: DataFrame, days: list[str], dt: str) -> SummaryLayer:
    """Bring the warehouse forward to run date ``dt`` by a batch of new and corrected days.

    ``raw`` holds the raw merchants and users, ``events`` all events of ``days`` as they are valid
    now; a day without events loses its old ones.  Only these days are validated, joined and
    totalled; the totals of all other days come from storage.  The match of users and merchants
    reads the stored detail tables, since ids of events may recur on several days.  Snapshots of
    other run dates stay, and the same batch again gives the same tables.
    """
    d = detail_from_raw(*raw, events)
    _concurrently({
        "dim_merchant": lambda: wh.write_table(d.merchants, DETAIL, "dim_merchant"),
        "dim_user": lambda: wh.write_table(d.users, DETAIL, "dim_user"),
        "fact_behavior": lambda: wh.write_partitions(d.fact, DETAIL, "fact_behavior", rebalance=True, days=days),
        "behavior_wide": lambda: wh.write_partitions(d.wide, DETAIL, "behavior_wide", rebalance=True, days=days),
    })
    totals = stored_totals(wh, d.fact, days)
    stored = DetailLayer(wh.read(DETAIL, "dim_merchant", DIM_MERCHANT), wh.read(DETAIL, "dim_user", DIM_USER),
                         wh.read(DETAIL, "fact_behavior", FACT_BEHAVIOR), wh.read(DETAIL, "behavior_wide", BEHAVIOR_WIDE))
    s = write_summary(wh, summary_from_detail(stored, dt, wh.read(SUMMARY, "day_event_totals", totals.schema)), dt)
    write_marts(wh, s, dt)
    return s


def overwrite_fact_partitions(spark: SparkSession, source_dir: str, month_prefix: str = "2026-02",
                              warehouse: str | None = None) -> DataFrame:
    """Write the whole fact by date, then rewrite only one month's dates from a new batch.

    Reading back gives the fact of all rows: the rewritten dates hold their rows once
    and every other date is untouched.
    """
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    raw = read_source(spark, source_dir, "behavior_raw")
    wh.write_partitions(D.fact_behavior(raw), DETAIL, "fact_behavior_batches", rebalance=True)
    batch = raw.where(F.col("behavior_time").startswith(month_prefix))
    wh.write_partitions(D.fact_behavior(batch), DETAIL, "fact_behavior_batches", rebalance=True)
    return wh.read(DETAIL, "fact_behavior_batches", FACT_BEHAVIOR)


def read_mart_snapshot(spark: SparkSession, source_dir: str, dt: str = RUN_DATE,
                       earlier: str = "2026-03-01",
                       columns: tuple[str, ...] = ("merchant_id", "merchant_name", "area", "score",
                                                   "total_orders", "avg_order_amount"),
                       warehouse: str | None = None) -> DataFrame:
    """Write the merchant ranking for two run dates, then load one date with chosen columns.

    The ``earlier`` snapshot is computed over the events before that date, the ``dt``
    one over all events.
    """
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    early = summary_from_source(spark, source_dir, earlier, events_before(spark, source_dir, earlier))
    wh.write_snapshot(A.merchant_ranking(early.merchant_stats, earlier), MARTS, "merchant_ranking")
    full = summary_from_source(spark, source_dir, dt)
    wh.write_snapshot(A.merchant_ranking(full.merchant_stats, dt), MARTS, "merchant_ranking")
    return wh.read_snapshot(MARTS, "merchant_ranking", MERCHANT_RANKING, dt, list(columns))


def overview_report(spark: SparkSession, source_dir: str, dt: str = RUN_DATE,
                    warehouse: str | None = None) -> DataFrame:
    """The stored business overview row of ``dt``."""
    return stored_mart(spark, source_dir, "business_overview", dt, warehouse)


# ---------------------------------------------------------------- dashboard reports
# Reports read the stored layers of the run date; the raw tables only when they changed since.

def top_merchants(spark: SparkSession, source_dir: str, dt: str = RUN_DATE, n: int = 10) -> DataFrame:
    """The ``n`` most popular merchants of the run date's merchant summary."""
    return reports.top_merchants(stored_layers(spark, source_dir, dt).merchant_stats, n)


def preference_distribution(spark: SparkSession, source_dir: str, dt: str = RUN_DATE) -> DataFrame:
    """User counts per declared cuisine and price range over the run date's user-value mart."""
    return reports.preference_distribution(stored_mart(spark, source_dir, "user_value", dt))


def lookup_users(spark: SparkSession, source_dir: str, dt: str = RUN_DATE) -> DataFrame:
    """Known / unknown status and profile of every user id seen in recommendation requests."""
    requests = read_source(spark, source_dir, "rec_requests")
    return reports.lookup_users(requests, stored_mart(spark, source_dir, "user_value", dt))


def area_report(spark: SparkSession, source_dir: str, dt: str = RUN_DATE) -> DataFrame:
    """Area dashboard rows over the run date's area-business mart."""
    return reports.area_report(stored_mart(spark, source_dir, "area_business", dt))


def daily_business_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event date: events, orders, amount, active users, buyers and conversion."""
    return reports.daily_business_trend(D.fact_behavior(read_source(spark, source_dir, "behavior_raw")))


def hourly_order_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, amount and share of orders per hour of day."""
    return reports.hourly_order_profile(D.fact_behavior(read_source(spark, source_dir, "behavior_raw")))


def retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the users who first ordered in a week, how many order again in each later week."""
    return reports.retention_cohorts(D.fact_behavior(read_source(spark, source_dir, "behavior_raw")))


def quarantine_rejects(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store every raw row that the detail layer drops, with all reasons; return their ids and reasons."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    parts = []
    for source, table, key, checks in (("merchant", "merchant_raw", "merchant_id", D.merchant_checks()),
                                       ("users", "user_raw", "user_id", D.user_checks()),
                                       ("behavior", "behavior_raw", "behavior_id", D.event_checks())):
        rows = D.rejected(read_source(spark, source_dir, table), checks)
        stored = wh.read_version(wh.write_table(rows, "quarantine", table), rows.schema)
        parts.append(stored.select(F.lit(source).alias("source"), F.col(key).alias("record_id"), "reasons"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def conversion_funnel(spark: SparkSession, source_dir: str, dt: str = RUN_DATE) -> DataFrame:
    """Per area, how many pairs of user and merchant go on from viewing to ordering to reviewing."""
    fact = D.fact_behavior(read_source(spark, source_dir, "behavior_raw"))
    return reports.conversion_funnel(fact, stored_layers(spark, source_dir, dt).merchant_stats)


def reconcile_layers(spark: SparkSession, source_dir: str, dt: str = RUN_DATE, warehouse: str | None = None) -> DataFrame:
    """Compare the orders and amount of every layer, so that lost or multiplied orders show."""
    s, d = stored_layers(spark, source_dir, dt, warehouse), detail_from_source(spark, source_dir)
    return reports.reconcile(
        {"behavior_raw": read_source(spark, source_dir, "behavior_raw"), "fact_behavior": d.fact, "behavior_wide": d.wide},
        {"merchant_stats": s.merchant_stats, "user_stats": s.user_stats, "area_stats": s.area_stats, "user_merchant_match": s.match,
         "business_overview": stored_mart(spark, source_dir, "business_overview", dt, warehouse)}, base="fact_behavior")


def backfill_rankings(spark: SparkSession, source_dir: str, first: str = "2026-01-05", weeks: int = 13,
                      warehouse: str | None = None) -> DataFrame:
    """Write the merchant ranking of past weeks and show how many places each merchant gained.

    Each run date counts the events of earlier days, from one pass over the log.  Snapshots
    of other dates stay; those of a rerun replace the earlier ones.
    """
    wh, d = Warehouse.for_source(spark, source_dir, warehouse), detail_from_source(spark, source_dir)
    totals = stored_totals(wh, d.fact)
    day = F.translate("dt", "/", "-")
    dates = [str(date.fromisoformat(first) + timedelta(weeks=i)) for i in range(weeks)]
    stats = [W.merchant_stats(d.merchants, None, dt, totals.where(day < dt)) for dt in dates]
    history = A.ranking_history(reduce(DataFrame.unionByName, stats))
    stored = wh.read_version(wh.write_table(history, MARTS, "ranking_history"), history.schema)
    wh.write_partitions(stored.drop("places_gained"), MARTS, "merchant_ranking", rebalance=True)
    return stored
