"""How far each stock's price-sentiment correlation can be trusted, and when the tone of
its news changed.

Both jobs first shrink the warehouse to daily rows, so a stock's group is bounded by the
calendar, whatever its number of articles. What remains per stock is array work that
Spark hands to numpy in Arrow batches.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.dates import week_monday
from tickerlens.operators.correlation import pooled_daily_sentiment
from tickerlens.operators.reports import daily_trend
from tickerlens.sources import tables

RESAMPLES = 4_000
SHORTEST_STRETCH = 5
# Relative variance below which a resample counts as constant.
CONSTANT = 1e-11


def _correlations(sums: np.ndarray) -> np.ndarray:
    """Pearson correlations from rows of n and the sums of x, y, x*x, y*y and x*y;
    NaN where x or y is constant."""
    n, x, y, xx, yy, xy = sums.T
    spread_x, spread_y = xx - x * x / n, yy - y * y / n
    constant = (spread_x <= CONSTANT * xx) | (spread_y <= CONSTANT * yy)
    return np.where(constant, np.nan, (xy - x * y / n) / np.sqrt(
        np.where(constant, 1, spread_x * spread_y)))


def interval(closes: np.ndarray, tones: np.ndarray, weeks: np.ndarray, seed: int,
             resamples: int = RESAMPLES) -> tuple[float, float, float]:
    """The correlation and its 2.5th and 97.5th percentiles when as many whole weeks as
    there are get drawn with replacement."""
    if len(closes) < 2 or np.ptp(closes) == 0 or np.ptp(tones) == 0:
        return np.nan, np.nan, np.nan
    x, y = ((values - values.mean()) / values.std() for values in (closes, tones))
    daily = np.column_stack([np.ones(len(x)), x, y, x * x, y * y, x * y])
    _, week = np.unique(weeks, return_inverse=True)
    weekly = np.column_stack([np.bincount(week, column) for column in daily.T])
    r = float(np.mean(x * y))
    if len(weekly) == 1:
        return r, np.nan, np.nan
    draws = np.random.default_rng(seed).multinomial(
        len(weekly), np.full(len(weekly), 1 / len(weekly)), resamples)
    found = _correlations(draws @ weekly)
    found = found[~np.isnan(found)]
    low, high = np.quantile(found, [0.025, 0.975], method="inverted_cdf") if len(found) else \
        (np.nan, np.nan)
    return r, float(low), float(high)


def correlation_intervals(fact: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Per stock the correlation of daily close and average sentiment over days with news,
    with a 95% confidence interval resampled by whole weeks, as days of one week are
    alike. Draws depend on the stock's name only, so the same rows give the same interval.
    Without a correlation, or with a single week, there is no interval."""
    days = daily_trend(fact).where(F.col("avg_sentiment").isNotNull()).select(
        "Stock", "Stock_Name", "Day", "daily_close", "avg_sentiment",
        week_monday("Day").alias("week"))

    def resample(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["Day", "Stock_Name"])
        r, low, high = interval(rows["daily_close"].to_numpy(), rows["avg_sentiment"].to_numpy(),
                                rows["week"].to_numpy().astype("datetime64[D]"),
                                zlib.crc32(str(key[0]).encode()), resamples)
        return pd.DataFrame({"Stock": [key[0]], "r": [r], "n_days": [len(rows)],
                             "n_weeks": [rows["week"].nunique()], "low": [low], "high": [high]})

    found = days.groupBy("Stock").applyInPandas(
        resample, "Stock string, r double, n_days bigint, n_weeks bigint, low double, high double")
    return found.select("Stock", F.nanvl("r", F.lit(None)).alias("r"), "n_days", "n_weeks",
                        F.nanvl("low", F.lit(None)).alias("low"),
                        F.nanvl("high", F.lit(None)).alias("high"))


def correlation_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    return correlation_intervals(tables.fact_history(spark, root))


def stretches(scores: np.ndarray, shortest: int = SHORTEST_STRETCH) -> list[int]:
    """Where the stretches of steady average start in the split that costs least.

    A stretch costs its squared distances from its mean and a price that grows with the
    noise between neighbouring scores. Found from the end: the best split of the scores
    from each place on. Of equally good splits the one with fewer stretches counts, then
    that whose next stretch starts earlier.
    """
    n = len(scores)
    if n < 2 * shortest:
        return [0]
    centred = scores - scores.mean()
    price = 2 * np.log(n) * np.mean(np.diff(scores) ** 2) / 2
    sums, squares = (np.concatenate([[0], np.cumsum(values)]) for values in (centred, centred ** 2))
    cost, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(spread, 0) + price + cost[ends]
        good = np.flatnonzero(total <= total.min() + 1e-12)
        best = good[np.argmin(count[ends[good]])]
        cost[start], count[start], following[start] = total[best], count[ends[best]] + 1, ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def tone_shifts(fact: DataFrame) -> DataFrame:
    """Split each stock's news days into stretches of steady average sentiment: one row
    per stretch with its days, mean and the change from the stretch before."""
    days = pooled_daily_sentiment(fact).where(F.col("avg_sentiment").isNotNull())

    def split(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("Day")
        scores = rows["avg_sentiment"].to_numpy()
        starts = np.array(stretches(scores))
        ends = np.append(starts[1:], len(rows))
        means = np.add.reduceat(scores, starts) / (ends - starts)
        return pd.DataFrame({
            "Stock": key[0], "from_day": rows["Day"].to_numpy()[starts],
            "to_day": rows["Day"].to_numpy()[ends - 1], "n_days": ends - starts,
            "mean_sentiment": means, "change": np.append(np.nan, np.diff(means))})

    found = days.groupBy("Stock").applyInPandas(
        split, "Stock string, from_day date, to_day date, n_days bigint, mean_sentiment double, "
               "change double")
    return found.withColumn("change", F.nanvl("change", F.lit(None)))


def tone_shifts_job(spark: SparkSession, root: str) -> DataFrame:
    return tone_shifts(tables.fact_history(spark, root))
