"""How sentiment relates to price: correlations, smoothing and regression.

All of these start from daily rows (one per stock and day), produced by a
map-side combinable aggregation of the fact table. Windows then partition by
stock over those daily rows, so a window partition holds at most one row per
calendar day, however many articles a stock has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.functions.stats import ols_slope, pearson
from tickerlens.operators.reports import daily_trend
from tickerlens.operators.staged import daily_returns
from tickerlens.sources import tables


def _pairs(x: Column, y: Column) -> tuple[Column, Column]:
    """Keep x and y only where both are present, so every moment below is
    computed over the same pairs."""
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x), F.when(both, y)


def _pearson_pairs(x: Column, y: Column) -> Column:
    px, py = _pairs(x, y)
    return pearson(px, py)


def pooled_daily_sentiment(fact: DataFrame) -> DataFrame:
    """Per stock and day with names pooled: article-weighted sentiment."""
    return fact.groupBy("Stock", "Day").agg(
        F.try_divide(F.sum("Sentiment"), F.sum("Record_Count")).alias("avg_sentiment"))


def price_sentiment_correlation(fact: DataFrame) -> DataFrame:
    """Per stock, Pearson correlation of daily close and daily average
    sentiment over the days with news (all names of a stock pooled)."""
    days = daily_trend(fact).where(F.col("avg_sentiment").isNotNull())
    return days.groupBy("Stock").agg(
        _pearson_pairs(F.col("daily_close"), F.col("avg_sentiment")).alias("r"),
        F.count(F.lit(1)).alias("n_days"))


def price_sentiment_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return price_sentiment_correlation(tables.fact_history(spark, root))


_DAILY_SQL = """
daily AS (
  SELECT Stock, Stock_Name, "Day", sum("Value") / count("Value") AS daily_close,
         sum(Sentiment) / nullif(sum(Record_Count), 0) AS avg_sentiment
  FROM fact_history GROUP BY Stock, Stock_Name, "Day")
"""

PRICE_SENTIMENT_CORRELATION_SQL = "WITH " + _DAILY_SQL + """
SELECT Stock,
       covar_samp(daily_close, avg_sentiment)
         / nullif(stddev_samp(daily_close) * stddev_samp(avg_sentiment), 0) AS r,
       count(*) AS n_days
FROM daily WHERE avg_sentiment IS NOT NULL
GROUP BY Stock
"""


def lagged_correlation(fact: DataFrame, lags: tuple[int, ...] = (0, 1, 2)) -> DataFrame:
    """Per stock and lag L, correlation of the close with the average
    sentiment L daily rows earlier (rows, not calendar days)."""
    w = Window.partitionBy("Stock").orderBy("Day", "Stock_Name")
    daily = daily_trend(fact).select(
        "Stock", "daily_close",
        *[F.lag("avg_sentiment", lag).over(w).alias(f"y{lag}") if lag else
          F.col("avg_sentiment").alias(f"y{lag}") for lag in lags])
    shifted = F.array(*[F.struct(F.lit(lag).alias("lag"), F.col(f"y{lag}").alias("y"))
                        for lag in lags])
    long = daily.select("Stock", "daily_close", F.explode(shifted).alias("s")).select(
        "Stock", F.col("s.lag").cast("int").alias("lag"), F.col("daily_close").alias("x"),
        F.col("s.y").alias("y"))
    x, y = F.col("x"), F.col("y")
    return long.groupBy("Stock", "lag").agg(
        _pearson_pairs(x, y).alias("r"),
        F.count(F.when(x.isNotNull() & y.isNotNull(), 1)).alias("n_pairs"))


def lagged_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return lagged_correlation(tables.fact_history(spark, root))


LAGGED_CORRELATION_SQL = "WITH " + _DAILY_SQL + """,
shifted AS (
  SELECT Stock, daily_close AS x, avg_sentiment AS y0,
         lag(avg_sentiment, 1) OVER w AS y1, lag(avg_sentiment, 2) OVER w AS y2
  FROM daily WINDOW w AS (PARTITION BY Stock ORDER BY "Day", Stock_Name)),
long AS (
  SELECT Stock, 0 AS lag, x, y0 AS y FROM shifted
  UNION ALL SELECT Stock, 1, x, y1 FROM shifted
  UNION ALL SELECT Stock, 2, x, y2 FROM shifted),
pairs AS (SELECT Stock, lag, CASE WHEN y IS NOT NULL THEN x END AS x,
                 CASE WHEN x IS NOT NULL THEN y END AS y FROM long)
SELECT Stock, CAST(lag AS INTEGER) AS lag,
       covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS r,
       count(x) AS n_pairs
FROM pairs GROUP BY Stock, lag
"""


def rolling_correlation(fact: DataFrame, window_days: int = 20) -> DataFrame:
    """Per stock and news day, the correlation of close and average
    sentiment over that day and up to ``window_days - 1`` earlier news days."""
    days = daily_trend(fact).where(F.col("avg_sentiment").isNotNull())
    w = (Window.partitionBy("Stock").orderBy("Day", "Stock_Name")
         .rowsBetween(-(window_days - 1), Window.currentRow))
    x, y = "daily_close", "avg_sentiment"
    r = F.try_divide(F.covar_samp(x, y).over(w),
                     F.stddev_samp(x).over(w) * F.stddev_samp(y).over(w))
    return days.select(
        "Stock", "Day",
        F.count(F.lit(1)).over(w).cast("int").alias("n"),
        r.alias("r"))


def rolling_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return rolling_correlation(tables.fact_history(spark, root))


ROLLING_CORRELATION_SQL = "WITH " + _DAILY_SQL + """
SELECT Stock, "Day", CAST(count(*) OVER w AS INTEGER) AS n,
       covar_samp(daily_close, avg_sentiment) OVER w
         / nullif(stddev_samp(daily_close) OVER w * stddev_samp(avg_sentiment) OVER w, 0) AS r
FROM daily WHERE avg_sentiment IS NOT NULL
WINDOW w AS (PARTITION BY Stock ORDER BY "Day", Stock_Name ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

# Weight below which a block's contribution to the moving average is far
# below double precision.
_EWMA_TAIL = 1e-17


def _ewma_block(d: float) -> int:
    """Rows per block for decay ``d``: the fewest with ``d**rows <= 1e-17``.
    Inside a block ``d**-j`` then stays below about 1e17 (no overflow), and
    values two blocks back weigh at most 1e-34."""
    if d <= _EWMA_TAIL:
        return 1
    return max(1, math.ceil(math.log(_EWMA_TAIL) / math.log(d)))


def ewma(daily: DataFrame, value: str, alpha: float = 0.3, key: str = "Stock",
         order: str = "Day") -> DataFrame:
    """Exponential moving average ``e1 = x1; en = alpha*xn + (1-alpha)*e(n-1)``
    per key, with built-in window functions only.

    The recursion unrolls to ``en = sum c_i x_i d^(n-i)`` with ``d = 1-alpha``.
    Rows are cut into blocks of B rows, B the fewest with ``d^B <= 1e-17``
    (110 for alpha 0.3); inside a block the sum is a running window sum of
    ``c_i x_i d^-j_i`` (j = position in block) scaled by ``d^j``, which stays
    far from overflow. The value entering a block is the previous block's
    last value, itself that block's local sum plus ``d^B`` times the one
    before; older blocks weigh less than ``d^2B`` (at most 1e-34) and are
    below double precision.

    The two previous block ends are read with running ``last`` windows in
    (block, position) order, the same sort as the in-block window, so the
    whole average costs one shuffle by key and no join.
    """
    if not 0.0 < alpha <= 1.0:
        raise ValueError(f"alpha must be in (0, 1], got {alpha}")
    d = 1.0 - alpha
    block = _ewma_block(d)
    by_key = Window.partitionBy(key).orderBy(order)
    k = F.row_number().over(by_key)
    ranked = daily.withColumn("_k", k - 1).withColumn(
        "_blk", F.floor(F.col("_k") / block)).withColumn(
        "_j", F.col("_k") % block)
    coef = F.when(F.col("_k") == 0, F.lit(1.0)).otherwise(F.lit(alpha))
    in_block = (Window.partitionBy(key, "_blk").orderBy("_k")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = F.pow(F.lit(d), F.col("_j")) * F.sum(
        coef * F.col(value) * F.pow(F.lit(d), -F.col("_j"))).over(in_block)
    # Every block but the last is full, so its end is the row with j = B-1.
    earlier = (Window.partitionBy(key).orderBy("_blk", "_k")
               .rowsBetween(Window.unboundedPreceding, -1))
    is_end = F.col("_j") == block - 1
    ends = (ranked.withColumn("_local", local)
            .withColumn("_end1", F.last(F.when(is_end, F.col("_local")), ignorenulls=True)
                        .over(earlier))
            .withColumn("_end2", F.last(F.when(is_end, F.col("_end1")), ignorenulls=True)
                        .over(earlier)))
    carry = (F.coalesce(F.col("_end1"), F.lit(0.0))
             + F.lit(d ** block) * F.coalesce(F.col("_end2"), F.lit(0.0)))
    return (ends.withColumn("ewma", F.col("_local") + F.pow(F.lit(d), F.col("_j") + 1) * carry)
            .drop("_k", "_blk", "_j", "_local", "_end1", "_end2"))


def ewma_sentiment(fact: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Per stock, the daily average sentiment over days with news (names
    pooled) and its exponential moving average in day order."""
    daily = pooled_daily_sentiment(fact).where(F.col("avg_sentiment").isNotNull())
    return ewma(daily, "avg_sentiment", alpha).select("Stock", "Day", "avg_sentiment", "ewma")


def ewma_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return ewma_sentiment(tables.fact_history(spark, root))


def sentiment_surprise(fact: DataFrame, prices: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Per stock and news day (names pooled): the day's average sentiment, its
    exponential moving average up to the previous news day, the surprise
    (the difference; NULL on a stock's first news day) and the return of
    the next valid trading day (NULL when none is known yet), to test
    whether unexpected tone moves prices more than tone itself."""
    daily = pooled_daily_sentiment(fact).where(F.col("avg_sentiment").isNotNull())
    prior = F.lag("ewma").over(Window.partitionBy("Stock").orderBy("Day"))
    smoothed = ewma(daily, "avg_sentiment", alpha).select(
        "Stock", "Day", F.col("avg_sentiment").alias("x"), prior.alias("prior_ewma"))
    pairs = pair_with_next_return(smoothed, prices, keep_unpaired=True)
    return pairs.select(
        "Stock", "Day", F.col("x").alias("avg_sentiment"), "prior_ewma",
        (F.col("x") - F.col("prior_ewma")).alias("surprise"),
        F.col("y").alias("next_return"))


def sentiment_surprise_job(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_surprise(tables.fact_history(spark, root), tables.price_rows(spark, root))


def market_cap_bucket(cap: Column) -> Column:
    """Large from 10 billion USD, mid from 2 billion, small below; unknown
    without a market cap."""
    return (F.when(cap.isNull(), F.lit("unknown"))
            .when(cap >= 1e10, F.lit("large"))
            .when(cap >= 2e9, F.lit("mid"))
            .otherwise(F.lit("small")))


def cap_bucket_correlation(fact: DataFrame, symbols: DataFrame) -> DataFrame:
    """The per-stock price-sentiment correlation, summarised per market-cap
    bucket: stocks with a correlation, their mean and the days behind it."""
    per_stock = price_sentiment_correlation(fact)
    caps = symbols.select(F.col("symbol").alias("Stock"), "market_cap_usd")
    return (per_stock.join(caps, "Stock", "left")
            .groupBy(market_cap_bucket(F.col("market_cap_usd")).alias("bucket"))
            .agg(F.count("r").alias("n_stocks"), F.avg("r").alias("mean_r"),
                 F.sum("n_days").alias("n_days")))


def cap_bucket_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return cap_bucket_correlation(tables.fact_history(spark, root), tables.tickers(spark, root))


CAP_BUCKET_CORRELATION_SQL = "WITH " + _DAILY_SQL + """,
per_stock AS (
  SELECT Stock,
         covar_samp(daily_close, avg_sentiment)
           / nullif(stddev_samp(daily_close) * stddev_samp(avg_sentiment), 0) AS r,
         count(*) AS n_days
  FROM daily WHERE avg_sentiment IS NOT NULL GROUP BY Stock)
SELECT CASE WHEN t.market_cap_usd IS NULL THEN 'unknown'
            WHEN t.market_cap_usd >= 1e10 THEN 'large'
            WHEN t.market_cap_usd >= 2e9 THEN 'mid' ELSE 'small' END AS bucket,
       count(r) AS n_stocks, avg(r) AS mean_r, CAST(sum(n_days) AS BIGINT) AS n_days
FROM per_stock s LEFT JOIN tickers t ON s.Stock = t.symbol
GROUP BY bucket
"""


def pair_with_next_return(daily: DataFrame, prices: DataFrame,
                          keep_unpaired: bool = False) -> DataFrame:
    """Per stock and day of ``daily`` (columns Stock, Day, x and any others,
    which are carried along): x and the return y of the next valid trading
    day after it, where both are known; with ``keep_unpaired``, days without
    a later return stay, with y NULL.

    The next return is found without a range join: measure rows and return
    rows of one stock are interleaved in one window ordered newest first, and
    each measure row takes the last return row seen before it.
    """
    extra = [c for c in daily.columns if c not in ("Stock", "Day", "x")]
    x_rows = daily.where(F.col("x").isNotNull()).select(
        "Stock", "Day", F.lit(1).alias("kind"), F.col("x").cast("double").alias("x"), *extra,
        F.lit(None).cast("double").alias("ret"))
    r_rows = daily_returns(prices).select(
        "Stock", "Day", F.lit(0).alias("kind"), F.lit(None).cast("double").alias("x"), "ret")
    # Newest first; on one day the measure row precedes that day's return,
    # so only strictly later returns are visible to it.
    w = (Window.partitionBy("Stock").orderBy(F.desc("Day"), F.desc("kind"))
         .rowsBetween(Window.unboundedPreceding, -1))
    next_ret = F.last(F.when(F.col("kind") == 0, F.struct("ret")), ignorenulls=True).over(w)
    rows = (x_rows.unionByName(r_rows, allowMissingColumns=True)
            .withColumn("nxt", next_ret)
            .where(F.col("kind") == 1))
    if not keep_unpaired:
        rows = rows.where(F.col("nxt.ret").isNotNull())
    return rows.select("Stock", "Day", "x", *extra, F.col("nxt.ret").alias("y"))


def next_day_pairs(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Per stock and news day (names pooled): the day's average sentiment x
    and the return y of the next valid trading day after it."""
    daily = pooled_daily_sentiment(fact).select("Stock", "Day", F.col("avg_sentiment").alias("x"))
    return pair_with_next_return(daily, prices)


def sentiment_regression(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Per stock, least-squares fit of the next valid day's return on the
    day's average sentiment (names pooled). NULL with fewer than three pairs
    or no variation in sentiment."""
    pairs = next_day_pairs(fact, prices)
    fit = pairs.groupBy("Stock").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        ols_slope("x", "y").alias("slope"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"))
    enough = F.col("n_pairs") >= 3
    return fit.select(
        "Stock", "n_pairs",
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"))


def sentiment_regression_job(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_regression(tables.fact_history(spark, root), tables.price_rows(spark, root))


SENTIMENT_REGRESSION_SQL = """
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
SELECT Stock, count(*) AS n_pairs,
       CASE WHEN count(*) >= 3 THEN covar_samp(x, y) / nullif(var_samp(x), 0) END AS slope,
       CASE WHEN count(*) >= 3 THEN avg(y) - covar_samp(x, y) / nullif(var_samp(x), 0) * avg(x) END
         AS intercept
FROM p GROUP BY Stock
"""
