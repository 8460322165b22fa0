"""Keep the daily trend of price and sentiment current while responses land.

Price and news responses are two streams that meet per stock. What a stock's rows
depend on is kept as the stream's state: the latest close of every day, and of every
requested week the latest feed's scores summed by day. A newer feed takes the place of
the older one, so its articles are taken back from the days they counted on. Each batch
emits the rows it changed; a day that lost its price is emitted without one.

Both rules only ask which response was requested last, so neither the cut into batches
nor the order of landing changes the result.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tickerlens import schemas
from tickerlens.functions.dates import compact_day, iso_date
from tickerlens.sources.payloads import with_news_feed, with_price_series
from tickerlens.streaming.common import latest_per_key, read_batches, run_stream, write_batch

TREND = "Stock string, Day date, daily_close double, avg_sentiment double, n_articles bigint"
EPOCH = dt.date(1970, 1, 1)


def _landed_prices(payloads: DataFrame) -> DataFrame:
    """Days, as numbers, and closes of each response with a series."""
    entries = F.filter(F.transform(F.map_entries("series"), lambda entry: F.struct(
        F.unix_date(iso_date(entry["key"])).alias("day"),
        entry["value"][schemas.ADJUSTED_CLOSE_KEY].try_cast("float").cast("double").alias("value"))),
        lambda entry: entry["day"].isNotNull())
    return (with_price_series(payloads).where(F.col("series").isNotNull())
            .select("symbol", "requested_at", "payload_id", F.lit(None).cast("int").alias("week"),
                    entries.alias("entries")))


def _landed_news(payloads: DataFrame) -> DataFrame:
    """Days, as numbers, and scores of each feed's usable items."""
    entries = F.filter(F.transform("feed", lambda item: F.struct(
        F.unix_date(compact_day(item["time_published"])).alias("day"),
        F.coalesce(item["overall_sentiment_score"].try_cast("float").cast("double"),
                   F.lit(0.0)).alias("value"))), lambda entry: entry["day"].isNotNull())
    return (with_news_feed(payloads).where(F.col("feed").isNotNull())
            .select("symbol", "requested_at", "payload_id", F.unix_date("week_start").alias("week"),
                    entries.alias("entries")))


def changed_days(state: dict, week: int | None, order: list[int], days: np.ndarray,
                 values: np.ndarray) -> set[str]:
    """Take one response into a stock's state; the days whose row may have changed.
    ``order`` is the request time and id by which the latest response wins."""
    if week is None:
        newer = {str(day): [order, value] for day, value in zip(days.tolist(), values.tolist())
                 if state["closes"].get(str(day), [[]])[0] < order}
        state["closes"].update(newer)
        return set(newer)
    before = state["feeds"].get(str(week), [[], {}])
    if before[0] >= order:
        return set()
    own, place = np.unique(days, return_inverse=True)
    sums = np.bincount(place, values, len(own)).tolist()
    found = {str(day): [count, total] for day, count, total in
             zip(own.tolist(), np.bincount(place, minlength=len(own)).tolist(), sums)}
    state["feeds"][str(week)] = [order, found]
    return found.keys() | before[1].keys()


def trend_rows(stock: str, state: dict, days: set[str]) -> pd.DataFrame:
    """The chart's rows of these days; without a valid price the close is null."""
    rows = []
    for day in sorted(days, key=int):
        close = state["closes"].get(day, [None, None])[1]
        news = [feed[day] for _, (_, feed) in sorted(state["feeds"].items()) if day in feed]
        count = sum(count for count, _ in news)
        rows.append((stock, EPOCH + dt.timedelta(days=int(day)),
                     close if close is not None and close > 0 else None,
                     sum(total for _, total in news) / count if count else None, count))
    return pd.DataFrame(rows, columns=["Stock", "Day", "daily_close", "avg_sentiment", "n_articles"])


def _update(key: tuple[str], frames: Iterator[pd.DataFrame],
            kept: GroupState) -> Iterator[pd.DataFrame]:
    state = json.loads(kept.get[0]) if kept.exists else {"closes": {}, "feeds": {}}
    days: set[str] = set()
    for frame in frames:
        for row in frame.itertuples():
            days |= changed_days(state, None if pd.isna(row.week) else int(row.week),
                                 [int(row.requested), int(row.payload_id)],
                                 np.asarray(row.days, np.int64), np.asarray(row.values, float))
    kept.update((json.dumps(state),))
    yield trend_rows(key[0], state, days)


def start_live_trend(spark: SparkSession, price_landing: str, news_landing: str,
                     price_schema: StructType, news_schema: StructType, output: str,
                     checkpoint: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None,
                     processing_time: str = "1 minute") -> StreamingQuery:
    """Start the stream over the folders in which price and news responses land. A null
    score counts as 0; items without a publish day and responses without content are
    left out."""

    def landed(folder: str, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder)

    responses = _landed_prices(landed(price_landing, price_schema)).unionByName(
        _landed_news(landed(news_landing, news_schema)))
    trend = responses.select(
        "symbol", "week", "payload_id", F.unix_micros("requested_at").alias("requested"),
        F.col("entries.day").alias("days"), F.col("entries.value").alias("values")).groupBy(
        "symbol").applyInPandasWithState(_update, TREND, "state string", "update",
                                         GroupStateTimeout.NoTimeout)
    return run_stream(trend, lambda batch, batch_id: write_batch(batch, output, batch_id), checkpoint,
                      output_mode="update", available_now=available_now,
                      processing_time=processing_time)


def read_trend(spark: SparkSession, output: str) -> DataFrame:
    """The chart as it stands: per stock and priced day the newest row."""
    rows = read_batches(spark, output, f"{TREND}, batch_id bigint")
    return latest_per_key(rows, ["Stock", "Day"]).where("daily_close IS NOT NULL")
