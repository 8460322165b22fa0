"""Operational checks that tie runs, responses and the warehouse together.

* ``run_load_audit``: what each run period actually left in the warehouse.
* ``sentiment_move_size``: whether strongly scored days precede larger
  next-day moves than neutral ones.
* ``news_volume_move``: whether busy news days precede larger moves,
  whatever their tone.
* ``earnings_news_move``: whether days with earnings news precede larger
  moves than other news days.
* ``stale_prices``: symbols whose price history predates the newest run that
  asked for them, so their closes are refetched before a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.functions.dates import compact_day, iso_date
from tickerlens.operators.batches import parsed_runs, run_symbols
from tickerlens.operators.corpus import expected_label, has_topic
from tickerlens.functions.stats import pearson
from tickerlens.operators.correlation import next_day_pairs, pair_with_next_return
from tickerlens.sources import tables
from tickerlens.sources.payloads import with_price_series


def run_load_audit(runs: DataFrame, symbols: DataFrame, fact: DataFrame) -> DataFrame:
    """Per run: known symbols requested, symbols with warehouse rows inside
    the run period, and the period's fact rows, articles and placeholder
    days for those symbols (zeros for a run whose dates do not parse).

    The period condition is a range; each run symbol is expanded into the
    period's days (bounded by the period's length) and equi-joined with the
    fact table reduced to one row per stock and day.
    """
    requested = run_symbols(runs, symbols)
    periods = parsed_runs(runs).select("run_id", "from_day", "to_day")
    days = F.when(F.col("to_day") > F.col("from_day"),
                  F.sequence("from_day", F.date_sub("to_day", 1))).otherwise(
        F.array().cast("array<date>"))
    run_days = requested.join(periods, "run_id").select(
        "run_id", F.col("symbol").alias("Stock"), F.explode(days).alias("Day"))
    daily = fact.groupBy("Stock", "Day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("Record_Count").alias("articles"),
        F.max((F.col("Record_Count") == 0).cast("int")).alias("placeholder"))
    per_symbol = (run_days.join(daily, ["Stock", "Day"])
                  .groupBy("run_id", "Stock")
                  .agg(F.sum("rows").alias("rows"), F.sum("articles").alias("articles"),
                       F.sum("placeholder").alias("placeholders")))
    loaded = per_symbol.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("symbols_loaded"), F.sum("rows").alias("fact_rows"),
        F.sum("articles").alias("n_articles"), F.sum("placeholders").alias("placeholder_days"))
    asked = requested.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_symbols"))
    zero = F.lit(0)
    return (runs.select("run_id", "state", "from_date", "to_date")
            .join(asked, "run_id", "left").join(loaded, "run_id", "left")
            .select("run_id", "state", "from_date", "to_date",
                    F.coalesce("n_symbols", zero).cast("bigint").alias("n_symbols"),
                    F.coalesce("symbols_loaded", zero).cast("bigint").alias("symbols_loaded"),
                    F.coalesce("fact_rows", zero).cast("bigint").alias("fact_rows"),
                    F.coalesce("n_articles", zero).cast("bigint").alias("n_articles"),
                    F.coalesce("placeholder_days", zero).cast("bigint")
                    .alias("placeholder_days")))


def run_load_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return run_load_audit(tables.flow_runs(spark, root), tables.tickers(spark, root),
                          tables.fact_history(spark, root))


RUN_LOAD_AUDIT_SQL = """
WITH r AS (
  SELECT run_id, TRY_CAST(from_date AS DATE) AS f, TRY_CAST(to_date AS DATE) AS t FROM flow_runs
  WHERE regexp_full_match(from_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(to_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(from_date AS DATE) IS NOT NULL AND TRY_CAST(to_date AS DATE) IS NOT NULL),
s AS (SELECT DISTINCT run_id, unnest(symbols) AS symbol FROM flow_runs),
k AS (SELECT * FROM s WHERE symbol IN (SELECT symbol FROM tickers)),
per_symbol AS (
  SELECT k.run_id, k.symbol, count(*) AS rows, sum(f.Record_Count) AS articles,
         count(DISTINCT CASE WHEN f.Record_Count = 0 THEN f."Day" END) AS placeholders
  FROM k JOIN r USING (run_id)
  JOIN fact_history f ON f.Stock = k.symbol AND f."Day" >= r.f AND f."Day" < r.t
  GROUP BY k.run_id, k.symbol),
loaded AS (
  SELECT run_id, count(*) AS symbols_loaded, sum(rows) AS fact_rows,
         sum(articles) AS n_articles, sum(placeholders) AS placeholder_days
  FROM per_symbol GROUP BY run_id),
asked AS (SELECT run_id, count(*) AS n_symbols FROM k GROUP BY run_id)
SELECT run_id, state, from_date, to_date,
       CAST(coalesce(n_symbols, 0) AS BIGINT) AS n_symbols,
       CAST(coalesce(symbols_loaded, 0) AS BIGINT) AS symbols_loaded,
       CAST(coalesce(fact_rows, 0) AS BIGINT) AS fact_rows,
       CAST(coalesce(n_articles, 0) AS BIGINT) AS n_articles,
       CAST(coalesce(placeholder_days, 0) AS BIGINT) AS placeholder_days
FROM flow_runs LEFT JOIN asked USING (run_id) LEFT JOIN loaded USING (run_id)
"""


def sentiment_move_size(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Per stock and sentiment class of the day's average score (the
    published label thresholds): news days, the mean next-day return and the
    mean absolute next-day return."""
    pairs = next_day_pairs(fact, prices)
    return pairs.groupBy("Stock", expected_label(F.col("x")).alias("sentiment_class")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("y").alias("mean_next_return"),
        F.avg(F.abs("y")).alias("mean_abs_next_return"))


def sentiment_move_size_job(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_move_size(tables.fact_history(spark, root), tables.price_rows(spark, root))


SENTIMENT_MOVE_SIZE_SQL = """
WITH x AS (
  SELECT Stock, "Day", sum(Sentiment) / nullif(sum(Record_Count), 0) AS x
  FROM fact_history GROUP BY Stock, "Day"),
v AS (
  SELECT Stock, "Day", max_by("Value", (source_file, "Value")) AS "Value"
  FROM price_rows WHERE "Value" > 0 AND NOT isnan("Value") GROUP BY Stock, "Day"),
r AS (
  SELECT Stock, "Day",
         CAST("Value" AS DOUBLE) / CAST(lag("Value") OVER (PARTITION BY Stock ORDER BY "Day") AS DOUBLE) - 1 AS ret
  FROM v),
pairs AS (
  SELECT x.Stock, x.x,
         (SELECT r.ret FROM r WHERE r.Stock = x.Stock AND r."Day" > x."Day" ORDER BY r."Day" LIMIT 1) AS y
  FROM x WHERE x.x IS NOT NULL),
p AS (SELECT * FROM pairs WHERE y IS NOT NULL)
SELECT Stock,
       CASE WHEN x <= -0.35 THEN 'Bearish' WHEN x <= -0.15 THEN 'Somewhat-Bearish'
            WHEN x < 0.15 THEN 'Neutral' WHEN x < 0.35 THEN 'Somewhat-Bullish'
            ELSE 'Bullish' END AS sentiment_class,
       count(*) AS n_days, avg(y) AS mean_next_return, avg(abs(y)) AS mean_abs_next_return
FROM p GROUP BY 1, 2
"""


def news_volume_move(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Per stock, over its news days (at least one article, names pooled)
    followed by a known next-day return: the days, their mean article count,
    the mean absolute next-day return and the Pearson correlation of the
    day's article count with that absolute return (NULL with fewer than two
    days or when either series is constant)."""
    daily = (fact.groupBy("Stock", "Day")
             .agg(F.sum("Record_Count").alias("n_articles"))
             .where(F.col("n_articles") > 0)
             .select("Stock", "Day", F.col("n_articles").alias("x")))
    pairs = pair_with_next_return(daily, prices).withColumn("move", F.abs("y"))
    return pairs.groupBy("Stock").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("x").alias("mean_articles"),
        F.avg("move").alias("mean_abs_next_return"),
        pearson("x", "move").alias("r"))


def news_volume_move_job(spark: SparkSession, root: str) -> DataFrame:
    return news_volume_move(tables.fact_history(spark, root), tables.price_rows(spark, root))


NEWS_VOLUME_MOVE_SQL = """
WITH x AS (
  SELECT Stock, "Day", CAST(sum(Record_Count) AS DOUBLE) AS x
  FROM fact_history GROUP BY Stock, "Day" HAVING sum(Record_Count) > 0),
v AS (
  SELECT Stock, "Day", max_by("Value", (source_file, "Value")) AS "Value"
  FROM price_rows WHERE "Value" > 0 AND NOT isnan("Value") GROUP BY Stock, "Day"),
r AS (
  SELECT Stock, "Day",
         CAST("Value" AS DOUBLE) / CAST(lag("Value") OVER (PARTITION BY Stock ORDER BY "Day") AS DOUBLE) - 1 AS ret
  FROM v),
pairs AS (
  SELECT x.Stock, x.x,
         (SELECT r.ret FROM r WHERE r.Stock = x.Stock AND r."Day" > x."Day" ORDER BY r."Day" LIMIT 1) AS y
  FROM x),
p AS (SELECT Stock, x, abs(y) AS move FROM pairs WHERE y IS NOT NULL)
SELECT Stock, count(*) AS n_days, avg(x) AS mean_articles, avg(move) AS mean_abs_next_return,
       covar_samp(x, move) / nullif(stddev_samp(x) * stddev_samp(move), 0) AS r
FROM p GROUP BY Stock
"""


def earnings_news_move(corpus: DataFrame, symbols: DataFrame, prices: DataFrame,
                       topic: str = "earnings") -> DataFrame:
    """Per known stock, over the archive's news days of the stock (days with
    at least one article mentioning it, by publish day) followed by a known
    next-day return: the days where at least one such article carries the
    topic (tags trimmed, case ignored) and the other news days, the mean
    absolute next-day return of each, and their ratio (NULL when a side is
    missing or the other days' mean is 0).

    The archive, not the warehouse, holds article topics. Mentions shrink to
    one row per stock and day map-side before anything shuffles, so a symbol
    named by a third of all articles sends at most one row per task and day;
    only then are unknown symbols dropped.
    """
    mentions = corpus.select(
        compact_day("time_published").alias("Day"),
        has_topic("topics", topic).cast("int").alias("tagged"),
        F.explode(F.array_distinct("tickers")).alias("Stock"))
    known = symbols.select(F.col("symbol").alias("Stock"))
    daily = (mentions.where(F.col("Day").isNotNull())
             .groupBy("Stock", "Day").agg(F.max("tagged").alias("x"))
             .join(known, "Stock", "left_semi"))
    pairs = pair_with_next_return(daily, prices).withColumn("move", F.abs("y"))
    on_topic = F.col("x") == 1
    return pairs.groupBy("Stock").agg(
        F.count_if(on_topic).alias("n_earnings_days"),
        F.avg(F.when(on_topic, F.col("move"))).alias("earnings_abs_move"),
        F.count_if(~on_topic).alias("n_other_days"),
        F.avg(F.when(~on_topic, F.col("move"))).alias("other_abs_move"),
    ).withColumn("move_ratio", F.try_divide("earnings_abs_move", "other_abs_move"))


def earnings_news_move_job(spark: SparkSession, root: str) -> DataFrame:
    return earnings_news_move(tables.news_corpus(spark, root), tables.tickers(spark, root),
                              tables.price_rows(spark, root))


EARNINGS_NEWS_MOVE_SQL = """
WITH m AS (
  SELECT CASE WHEN regexp_matches(time_published, '^[0-9]{8}')
              THEN CAST(try_strptime(left(time_published, 8), '%Y%m%d') AS DATE) END AS "Day",
         coalesce(list_bool_or(list_transform(topics, lambda t: lower(trim(t)) = 'earnings')),
                  false) AS tagged,
         unnest(list_distinct(tickers)) AS Stock
  FROM news_corpus),
x AS (
  SELECT Stock, "Day", max(CASE WHEN tagged THEN 1 ELSE 0 END) AS x
  FROM m WHERE "Day" IS NOT NULL AND Stock IN (SELECT symbol FROM tickers)
  GROUP BY Stock, "Day"),
v AS (
  SELECT Stock, "Day", max_by("Value", (source_file, "Value")) AS "Value"
  FROM price_rows WHERE "Value" > 0 AND NOT isnan("Value") GROUP BY Stock, "Day"),
r AS (
  SELECT Stock, "Day",
         CAST("Value" AS DOUBLE) / CAST(lag("Value") OVER (PARTITION BY Stock ORDER BY "Day") AS DOUBLE) - 1 AS ret
  FROM v),
pairs AS (
  SELECT x.Stock, x.x,
         (SELECT r.ret FROM r WHERE r.Stock = x.Stock AND r."Day" > x."Day" ORDER BY r."Day" LIMIT 1) AS y
  FROM x),
p AS (SELECT Stock, x, abs(y) AS move FROM pairs WHERE y IS NOT NULL),
s AS (
  SELECT Stock,
         count(*) FILTER (WHERE x = 1) AS n_earnings_days,
         avg(move) FILTER (WHERE x = 1) AS earnings_abs_move,
         count(*) FILTER (WHERE x = 0) AS n_other_days,
         avg(move) FILTER (WHERE x = 0) AS other_abs_move
  FROM p GROUP BY Stock)
SELECT *, earnings_abs_move / nullif(other_abs_move, 0) AS move_ratio FROM s
"""


def stale_prices(runs: DataFrame, symbols: DataFrame, price_payloads: DataFrame) -> DataFrame:
    """Known symbols whose latest response holding a daily series was
    requested before the newest run that asked for them started (or that
    have no such response), with that run and the history's last day."""
    requested = run_symbols(runs, symbols).join(
        runs.select("run_id", "started_at"), "run_id")
    newest = Window.partitionBy("symbol").orderBy(F.desc("started_at"), F.desc("run_id"))
    last_run = (requested.withColumn("_rn", F.row_number().over(newest))
                .where(F.col("_rn") == 1).drop("_rn"))
    usable = with_price_series(price_payloads).where(F.col("series").isNotNull()).select(
        "symbol", "requested_at", "payload_id",
        F.array_max(F.transform(F.map_keys("series"), iso_date)).alias("last_day"))
    latest = usable.groupBy("symbol").agg(
        F.max(F.struct("requested_at", "payload_id", "last_day")).alias("best"))
    return (last_run.join(latest, "symbol", "left")
            .where(F.col("best").isNull() | (F.col("best.requested_at") < F.col("started_at")))
            .select("symbol", "run_id", F.col("started_at").alias("run_started_at"),
                    F.col("best.requested_at").alias("last_fetch"),
                    F.col("best.last_day").alias("last_day")))


def stale_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_prices(tables.flow_runs(spark, root), tables.tickers(spark, root),
                        tables.price_payloads(spark, root))
