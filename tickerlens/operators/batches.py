"""Planning and auditing news requests.

A run asks for every requested symbol and every week of its period: the week
list starts at the run's first day and steps by seven days while strictly
before its end (the first day is always listed). Each request covers five
days from its week start and is filed under ``<symbol>_<week start>``.

Run tables are small, but the plans they expand to grow with symbols times
weeks; every step is an equi-join or an explode, never a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.dates import batch_key, compact_midnight, iso_date, week_starts
from tickerlens.operators.ingest import news_summary
from tickerlens.sources import tables


def parsed_runs(runs: DataFrame) -> DataFrame:
    """Runs whose both period bounds are exactly ``YYYY-MM-DD``, as dates."""
    return (runs.withColumn("from_day", iso_date("from_date"))
            .withColumn("to_day", iso_date("to_date"))
            .where(F.col("from_day").isNotNull() & F.col("to_day").isNotNull()))


def run_weeks(runs: DataFrame) -> DataFrame:
    """Week starts of each run period, as the news requests cover them. A
    start that is not a Monday is kept as given."""
    return parsed_runs(runs).select(
        "run_id", F.explode(week_starts("from_day", "to_day")).alias("week_start"))


def run_weeks_job(spark: SparkSession, root: str) -> DataFrame:
    return run_weeks(tables.flow_runs(spark, root))


RUN_WEEKS_SQL = """
WITH r AS (
  SELECT run_id, TRY_CAST(from_date AS DATE) AS f, TRY_CAST(to_date AS DATE) AS t FROM flow_runs
  WHERE regexp_full_match(from_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(to_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(from_date AS DATE) IS NOT NULL AND TRY_CAST(to_date AS DATE) IS NOT NULL)
SELECT run_id, CAST(unnest(generate_series(f, greatest(f, t - 1), INTERVAL 7 DAY)) AS DATE)
       AS week_start
FROM r
"""


def run_symbols(runs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Distinct requested symbols of each run that the symbol table knows
    (exact text: case and spaces matter)."""
    requested = runs.select("run_id", F.explode(F.array_distinct("symbols")).alias("symbol"))
    return requested.join(symbols.select("symbol"), "symbol", "left_semi")


def batch_requests(runs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Every known requested symbol of a run paired with every week of its
    period, with the five-day request window and the batch key."""
    weeks = run_weeks(runs)
    return (run_symbols(runs, symbols).join(weeks, "run_id")
            .select("run_id", "symbol", "week_start",
                    compact_midnight("week_start").alias("time_from"),
                    compact_midnight(F.date_add("week_start", 5)).alias("time_to"),
                    batch_key("symbol", "week_start").alias("batch_key")))


def batch_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return batch_requests(tables.flow_runs(spark, root), tables.tickers(spark, root))


BATCH_REQUESTS_SQL = """
WITH r AS (
  SELECT run_id, symbols, TRY_CAST(from_date AS DATE) AS f, TRY_CAST(to_date AS DATE) AS t FROM flow_runs
  WHERE regexp_full_match(from_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(to_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(from_date AS DATE) IS NOT NULL AND TRY_CAST(to_date AS DATE) IS NOT NULL),
w AS (SELECT run_id, CAST(unnest(generate_series(f, greatest(f, t - 1), INTERVAL 7 DAY)) AS DATE)
             AS week_start FROM r),
s AS (SELECT DISTINCT run_id, unnest(symbols) AS symbol FROM flow_runs)
SELECT s.run_id, s.symbol, w.week_start,
       strftime(w.week_start, '%Y%m%d') || 'T0000' AS time_from,
       strftime(w.week_start + 5, '%Y%m%d') || 'T0000' AS time_to,
       s.symbol || '_' || strftime(w.week_start, '%Y-%m-%d') AS batch_key
FROM s JOIN w USING (run_id)
WHERE s.symbol IN (SELECT symbol FROM tickers)
"""


def unknown_run_symbols(runs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Requested symbols the symbol table does not know, which the name
    lookup would silently drop, with how often each run lists them."""
    requested = runs.select("run_id", F.explode("symbols").alias("symbol"))
    return (requested.groupBy("run_id", "symbol").agg(F.count(F.lit(1)).alias("n_times"))
            .join(symbols.select("symbol"), "symbol", "left_anti")
            .select("run_id", "symbol", "n_times"))


def unknown_run_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    return unknown_run_symbols(tables.flow_runs(spark, root), tables.tickers(spark, root))


UNKNOWN_RUN_SYMBOLS_SQL = """
WITH s AS (SELECT run_id, unnest(symbols) AS symbol FROM flow_runs)
SELECT run_id, symbol, count(*) AS n_times FROM s
WHERE NOT EXISTS (SELECT 1 FROM tickers t WHERE t.symbol = s.symbol)
GROUP BY run_id, symbol
"""


def landed_batches(payloads: DataFrame) -> DataFrame:
    """Per run, symbol and week with at least one landed response: whether a
    response holds a feed list (an empty list counts) and the item count of
    the latest such response."""
    summary = news_summary(payloads, "run_id", "requested_at")
    best = F.max(F.when(F.col("has_feed"), F.struct("requested_at", "payload_id", "n_items")))
    return (summary.groupBy("run_id", "symbol", "week_start")
            .agg(F.bool_or("has_feed").alias("usable"), best.alias("best"))
            .select("run_id", "symbol", "week_start", "usable",
                    F.col("best.n_items").alias("n_items")))


def resume_runs(runs: DataFrame, symbols: DataFrame, payloads: DataFrame) -> DataFrame:
    """Batches of unfinished runs that never landed a usable response; only
    these need fetching again, never a batch that is done."""
    open_runs = runs.where(F.col("state") != F.lit("COMPLETED"))
    planned = batch_requests(open_runs, symbols).select("run_id", "symbol", "week_start")
    theirs = payloads.join(open_runs.select("run_id"), "run_id", "left_semi")
    done = landed_batches(theirs).where("usable").select("run_id", "symbol", "week_start")
    return planned.join(done, ["run_id", "symbol", "week_start"], "left_anti")


def resume_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return resume_runs(tables.flow_runs(spark, root), tables.tickers(spark, root),
                       tables.news_payloads(spark, root))


def run_audit(runs: DataFrame, symbols: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per run: batches planned, landed and usable, and the items returned by
    the latest usable response of each usable batch."""
    planned = (batch_requests(runs, symbols).groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("planned")))
    landed = (landed_batches(payloads).groupBy("run_id")
              .agg(F.count(F.lit(1)).alias("landed"),
                   F.count(F.when(F.col("usable"), 1)).alias("usable"),
                   F.sum(F.when(F.col("usable"), F.col("n_items"))).alias("n_items")))
    return (runs.select("run_id", "state")
            .join(planned, "run_id", "left").join(landed, "run_id", "left")
            .select("run_id", "state",
                    F.coalesce("planned", F.lit(0)).cast("bigint").alias("planned"),
                    F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"),
                    F.coalesce("usable", F.lit(0)).cast("bigint").alias("usable"),
                    F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items")))


def run_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return run_audit(tables.flow_runs(spark, root), tables.tickers(spark, root),
                     tables.news_payloads(spark, root))
