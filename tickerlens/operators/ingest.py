"""From raw price and news responses to typed rows, with every unusable
response or feed item reported instead of silently skipped.

Responses are decoded once per job. Choosing the latest response of a symbol
(or of a symbol and week) uses a rank-1 window filter, which Spark evaluates
as a per-partition group limit before the shuffle: only one candidate per
key and task crosses the network, however many times a symbol was fetched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.functions.dates import compact_day, date_micros, iso_date
from tickerlens.functions.stats import pearson
from tickerlens.session import stored
from tickerlens.sources import tables
from tickerlens.sources.payloads import body_missing, payload_reason, with_news_feed, \
    with_price_series, with_scored_news_feed

DEFAULT_PRICE_FROM = "2023-01-02"
DEFAULT_PRICE_TO = "2024-12-30"


# ---------------------------------------------------------------- prices

def decode_price_payloads(payloads: DataFrame) -> DataFrame:
    """Per price response: whether it holds a daily series, how many day keys
    and the latest key that is a valid date."""
    decoded = with_price_series(payloads)
    series = F.col("series")
    return decoded.select(
        "payload_id", "symbol",
        series.isNotNull().alias("has_series"),
        F.when(series.isNotNull(), F.size(series)).cast("int").alias("n_days"),
        F.array_max(F.transform(F.map_keys(series), iso_date)).alias("last_day"))


def decode_price_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    return decode_price_payloads(tables.price_payloads(spark, root))


def explode_series(decoded: DataFrame, *keep: str) -> DataFrame:
    """One row per day key with a valid date; Value is the adjusted close as a
    32-bit float, NULL when absent or not a number."""
    entries = decoded.select(*keep, F.explode("series").alias("key", "entry"))
    close = F.col("entry").getField(schemas.ADJUSTED_CLOSE_KEY)
    return (entries.withColumn("Day", iso_date("key"))
            .where(F.col("Day").isNotNull())
            .select(*keep, "Day", close.try_cast("float").alias("Value")))


def flatten_prices(payloads: DataFrame) -> DataFrame:
    """Every daily series of every usable response, one row per response and
    day (all fetches, not only the latest)."""
    decoded = with_price_series(payloads).where(F.col("series").isNotNull())
    return explode_series(decoded.withColumnRenamed("symbol", "Stock"), "payload_id", "Stock")


def flatten_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_prices(tables.price_payloads(spark, root))


def judged_prices(payloads: DataFrame) -> DataFrame:
    """Price responses with their ``series`` in place of the body, and the
    ``reason`` why a response has none."""
    reason = payload_reason(body_missing("body"), F.col("parses"),
                            F.col("series").isNotNull(), "missing_series")
    return with_price_series(payloads).withColumn("reason", reason).drop("body", "parses")


def price_rejects(payloads: DataFrame, symbols: DataFrame) -> DataFrame:
    """Price responses without a usable series, with the reason, and symbols
    that have no response at all."""
    return unusable_prices(judged_prices(payloads), symbols)


def unusable_prices(judged: DataFrame, symbols: DataFrame) -> DataFrame:
    """``price_rejects`` over responses already decoded."""
    bad = judged.select("payload_id", "symbol", "reason").where(F.col("reason").isNotNull())
    fetched = judged.select("symbol").distinct()
    absent = symbols.select("symbol").join(fetched, "symbol", "left_anti").select(
        F.lit(None).cast("bigint").alias("payload_id"), "symbol",
        F.lit("no_response").alias("reason"))
    return bad.unionByName(absent)


def price_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return price_rejects(tables.price_payloads(spark, root), tables.tickers(spark, root))


def latest_by(decoded: DataFrame, content: str, *keys: str) -> DataFrame:
    """Per key, the decoded response with the greatest request time among
    those holding ``content`` (ties to the greater payload id)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("requested_at"), F.desc("payload_id"))
    return (decoded.where(F.col(content).isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))


def days_within(judged: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """Cut each series to the day keys of ``[from_date, to_date)`` before it is
    stored or shuffled. ISO dates order as text; a response keeps its series,
    if only an empty one."""
    lo, hi = (dt.date.fromisoformat(d).isoformat() for d in (from_date, to_date))
    return judged.withColumn("series", F.map_filter(
        "series", lambda day, _: (day >= lo) & (day < hi)))


def named(df: DataFrame, symbols: DataFrame, symbol_col: str = "Stock") -> DataFrame:
    """Attach the company name; symbols missing from the table are dropped."""
    names = symbols.select(F.col("symbol").alias(symbol_col), F.col("company").alias("Stock_Name"))
    return df.join(names, symbol_col, "inner")


def latest_prices(payloads: DataFrame, symbols: DataFrame,
                  from_date: str = DEFAULT_PRICE_FROM,
                  to_date: str = DEFAULT_PRICE_TO) -> DataFrame:
    """The price table: per symbol the latest full-history response,
    flattened, named and limited to ``from <= Day < to``."""
    return price_table(days_within(with_price_series(payloads), from_date, to_date), symbols)


def price_table(decoded: DataFrame, symbols: DataFrame) -> DataFrame:
    """All days of each symbol's latest series, named from the symbol table."""
    latest = latest_by(decoded, "series", "symbol").withColumnRenamed("symbol", "Stock")
    return named(explode_series(latest, "Stock"), symbols).select(*schemas.PRICE_COLUMNS)


def latest_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_prices(tables.price_payloads(spark, root), tables.tickers(spark, root))


def price_revisions(payloads: DataFrame) -> DataFrame:
    """Days whose adjusted close changed between consecutive usable fetches of
    a symbol's history (earlier and later by request time). The parsed series
    are stored once, as both sides of the comparison read them."""
    decoded = stored(with_price_series(payloads).where(F.col("series").isNotNull())
                     .select("symbol", "payload_id", "requested_at", "series"), "price-series")
    w = Window.partitionBy("symbol").orderBy("requested_at", "payload_id")
    pairs = (decoded.select("symbol", "payload_id", "requested_at")
             .withColumn("old_payload_id", F.lag("payload_id").over(w))
             .where(F.col("old_payload_id").isNotNull())
             .select("symbol", "old_payload_id", F.col("payload_id").alias("new_payload_id")))
    flat = explode_series(decoded, "payload_id").where(F.col("Value").isNotNull())
    old = flat.select(F.col("payload_id").alias("old_payload_id"), "Day",
                      F.col("Value").alias("old_value"))
    new = flat.select(F.col("payload_id").alias("new_payload_id"), "Day",
                      F.col("Value").alias("new_value"))
    return (pairs.join(old, "old_payload_id").join(new, ["new_payload_id", "Day"])
            .where(F.col("old_value") != F.col("new_value"))
            .select("symbol", "Day", "old_payload_id", "new_payload_id", "old_value",
                    "new_value"))


def price_revisions_job(spark: SparkSession, root: str) -> DataFrame:
    return price_revisions(tables.price_payloads(spark, root))


# ---------------------------------------------------------------- news

def news_summary(payloads: DataFrame, *keep: str) -> DataFrame:
    """Per news response: whether it holds a feed list and its length."""
    decoded = with_news_feed(payloads)
    feed = F.col("feed")
    return decoded.select(
        "payload_id", "symbol", "week_start", *keep,
        feed.isNotNull().alias("has_feed"),
        F.when(feed.isNotNull(), F.size(feed)).cast("int").alias("n_items"))


def decode_news_payloads(payloads: DataFrame) -> DataFrame:
    """Per news response: whether it holds a feed list and its length."""
    return news_summary(payloads)


def decode_news_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    return decode_news_payloads(tables.news_payloads(spark, root))


def feed_items(decoded: DataFrame, *keep: str) -> DataFrame:
    """One row per feed item with its 0-based position and publish day."""
    items = decoded.select(*keep, F.posexplode("feed").alias("item_pos", "item"))
    return items.withColumn("item_pos", F.col("item_pos").cast("int")).withColumn(
        "Day", compact_day(F.col("item.time_published")))


def article_columns(items: DataFrame) -> list:
    return [F.col("item.time_published").alias("Time"), "Day",
            F.col("item.url").alias("URL"), F.col("item.title").alias("Title"),
            F.col("item.overall_sentiment_score").try_cast("float").alias("Sentiment"),
            F.lit(1).alias("Record_Count")]


def flatten_articles(payloads: DataFrame) -> DataFrame:
    """One article row per usable feed item (its publish time starts with a
    valid YYYYMMDD date) of every usable response, repeats included."""
    decoded = with_news_feed(payloads).where(F.col("feed").isNotNull())
    items = feed_items(decoded.withColumnRenamed("symbol", "Stock"), "payload_id", "Stock")
    return items.where(F.col("Day").isNotNull()).select(
        "payload_id", "item_pos", "Stock", *article_columns(items))


def flatten_articles_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_articles(tables.news_payloads(spark, root))


def judged_news(payloads: DataFrame) -> DataFrame:
    """News responses with their ``feed`` in place of the body, and the
    ``reason`` why a response has none."""
    reason = payload_reason(body_missing("body"), F.col("parses"),
                            F.col("feed").isNotNull(), "missing_feed")
    return with_news_feed(payloads).withColumn("reason", reason).drop("body", "parses")


def news_rejects(payloads: DataFrame) -> DataFrame:
    """Unusable news responses (item_pos NULL) and unusable feed items
    (reason 'bad_item'), so every item lands in the articles or here.

    One pass per response: its rejects are built as an array (the
    response's own reason, or the positions of its bad items) and exploded.
    """
    return unusable_news(judged_news(payloads))


def unusable_news(judged: DataFrame) -> DataFrame:
    """``news_rejects`` over responses already decoded."""
    reason = F.col("reason")
    bad_items = F.filter(
        F.transform("feed", lambda item, pos: F.struct(
            pos.cast("int").alias("item_pos"), F.lit("bad_item").alias("reason"),
            compact_day(item["time_published"]).isNull().alias("bad"))),
        lambda r: r["bad"])
    whole = F.array(F.struct(F.lit(None).cast("int").alias("item_pos"), reason.alias("reason"),
                             F.lit(True).alias("bad")))
    rejects = F.when(reason.isNotNull(), whole).otherwise(bad_items)
    return judged.select("payload_id", "symbol", "week_start",
                         F.explode(rejects).alias("r")).select(
        "payload_id", "symbol", "week_start", "r.item_pos", "r.reason")


def news_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return news_rejects(tables.news_payloads(spark, root))


def feed_articles(decoded: DataFrame, symbols: DataFrame, *keep: str) -> DataFrame:
    """The usable items of decoded feeds as article rows, named from the
    symbol table."""
    items = feed_items(decoded.withColumnRenamed("symbol", "Stock"), "Stock", *keep)
    rows = items.where(F.col("Day").isNotNull()).select("Stock", *keep, *article_columns(items))
    return named(rows, symbols).select(*keep, *schemas.ARTICLE_COLUMNS)


def news_coverage(payloads: DataFrame, limit: int = 200) -> DataFrame:
    """Per landed symbol-week batch: items in its latest response with a
    feed, whether the request limit was hit, and how often it was requested."""
    decoded = news_summary(payloads, "requested_at")
    best = F.max(F.when(F.col("has_feed"),
                        F.struct("requested_at", "payload_id", "n_items")))
    per_batch = decoded.groupBy("symbol", "week_start").agg(
        best.alias("best"), F.count(F.lit(1)).alias("n_requests"))
    return (per_batch.where(F.col("best").isNotNull())
            .select("symbol", "week_start", F.col("best.n_items").alias("n_items"),
                    (F.col("best.n_items") >= limit).alias("capped"), "n_requests"))


def news_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return news_coverage(tables.news_payloads(spark, root))


def ticker_score_gap(payloads: DataFrame) -> DataFrame:
    """Per requested symbol: how the article's score for that symbol differs
    from its whole-article score. Over the distinct items (url, publish time,
    title and both scores) of each symbol-week's latest response holding a
    feed, where the whole-article score and the first per-ticker entry naming
    the requested symbol both read as numbers: items, the mean of each score,
    the mean gap (ticker minus whole article) and their Pearson correlation.

    Only a response's key columns and its parsed feed cross the ranking
    shuffle; items shrink to distinct rows map-side before the per-symbol
    aggregation, so a busy symbol's full batches add no hot task.
    """
    latest = latest_by(with_scored_news_feed(payloads), "feed", "symbol", "week_start")
    items = latest.select("symbol", F.explode("feed").alias("item"))
    own = F.filter("item.ticker_sentiment", lambda t: t["ticker"] == F.col("symbol"))
    scored = items.select(
        "symbol", F.col("item.url").alias("url"),
        F.col("item.time_published").alias("time_published"),
        F.col("item.title").alias("title"),
        F.col("item.overall_sentiment_score").try_cast("double").alias("overall"),
        F.get(own, 0)["ticker_sentiment_score"].try_cast("double").alias("ticker"))
    usable = scored.where(F.col("overall").isNotNull() & F.col("ticker").isNotNull()
                          & ~F.isnan("overall") & ~F.isnan("ticker")).dropDuplicates()
    return usable.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.avg("overall").alias("mean_overall"),
        F.avg("ticker").alias("mean_ticker"),
        F.avg(F.col("ticker") - F.col("overall")).alias("mean_gap"),
        pearson("ticker", "overall").alias("r"))


def ticker_score_gap_job(spark: SparkSession, root: str) -> DataFrame:
    return ticker_score_gap(tables.news_payloads(spark, root))


def late_news_payloads(payloads: DataFrame, grace_days: int = 7) -> DataFrame:
    """News responses that landed more than ``grace_days`` after their
    five-day window closed, with the whole days elapsed since it closed."""
    closed = date_micros("week_start") + 5 * 86_400_000_000
    landed = F.unix_micros("requested_at")
    return (payloads.where(landed > closed + grace_days * 86_400_000_000)
            .select("payload_id", "symbol", "week_start",
                    F.floor((landed - closed) / F.lit(86_400_000_000)).cast("int")
                    .alias("lag_days")))


def late_news_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    return late_news_payloads(tables.news_payloads(spark, root))


LATE_NEWS_PAYLOADS_SQL = """
SELECT payload_id, symbol, week_start,
       CAST(floor((epoch_us(requested_at) - epoch_us(CAST(week_start AS TIMESTAMP) + INTERVAL 5 DAY))
                  / 86400000000) AS INTEGER) AS lag_days
FROM news_payloads
WHERE requested_at > CAST(week_start AS TIMESTAMP) + INTERVAL 12 DAY
"""
