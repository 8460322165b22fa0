"""Streams, fed by landing a table slice by slice in arrival order and
restarting from the checkpoint after each slice, against batch answers."""

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, data_root, spark_rows
from tickerlens import schemas
from tickerlens.operators import ingest
from tickerlens.sources import tables
from tickerlens.streaming import hourly_sentiment, live_trend, news_ingest, price_upserts


def _land_in_slices(df, arrival, landing, start, n=3):
    """Test input: split by arrival time, land each slice, run to completion."""
    rows = sorted(df.select(F.unix_micros(arrival).alias("t")).collect())
    cuts = [rows[(len(rows) * i) // n][0] for i in range(1, n)]
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        t = F.unix_micros(arrival)
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t >= F.lit(lo))
        if hi is not None:
            cond = cond & (t < F.lit(hi))
        df.where(cond).write.mode("append").parquet(landing)
        start().awaitTermination()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_news_ingest_resumes_without_loss_or_duplicates(spark, scratch, scale):
    root = data_root(scale)
    payloads = tables.news_payloads(spark, root)
    symbols = tables.tickers(spark, root)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "articles")
    quarantine, ckpt = os.path.join(scratch, "quarantine"), os.path.join(scratch, "ckpt")

    def start():
        return news_ingest.start_news_ingest(spark, landing, payloads.schema, symbols, out,
                                             quarantine, ckpt)

    _land_in_slices(payloads, "requested_at", landing, start)
    # A restart with nothing new to read must not add anything.
    start().awaitTermination()
    got = news_ingest.read_articles(spark, out)
    names = symbols.select(F.col("symbol").alias("Stock"), F.col("company").alias("Stock_Name"))
    expected = ingest.flatten_articles(payloads).join(names, "Stock", "left").select(
        *news_ingest.ARTICLE_COLUMNS)
    assert_rows_equal(got.columns, spark_rows(got), expected.columns, spark_rows(expected))
    keys = got.groupBy("payload_id", "item_pos").count().where("count > 1").count()
    assert keys == 0
    rejected = spark.read.parquet(quarantine)
    bad = ingest.news_rejects(payloads).where(F.col("item_pos").isNull())
    assert sorted(r.payload_id for r in rejected.collect()) == \
        sorted(r.payload_id for r in bad.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_price_upserts_keep_the_newest_fetch(spark, scratch, scale):
    root = data_root(scale)
    payloads = tables.price_payloads(spark, root)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "prices")

    def start():
        return price_upserts.start_price_upserts(spark, landing, payloads.schema, out,
                                                 os.path.join(scratch, "ckpt"))

    _land_in_slices(payloads, "requested_at", landing, start)
    got = price_upserts.read_prices(spark, out)
    flat = ingest.flatten_prices(payloads).join(
        payloads.select("payload_id", "requested_at"), "payload_id")
    best = {}
    for r in flat.collect():
        key = (r.Stock, r.Day)
        if key not in best or (r.requested_at, r.payload_id) > best[key][0]:
            best[key] = ((r.requested_at, r.payload_id), r.Value, r.payload_id)
    expected = [(k[0], k[1], v[1], v[2]) for k, v in best.items()]
    assert_rows_equal(got.columns, spark_rows(got), ["Stock", "Day", "Value", "payload_id"],
                      expected)


def _publish(text):
    m = re.fullmatch(r"([0-9]{8})T([0-9]{2})([0-9]{2})([0-9]{2})?", text or "")
    if not m:
        return None
    try:
        day = dt.datetime.strptime(m.group(1), "%Y%m%d")
    except ValueError:
        return None
    h, mi, s = int(m.group(2)), int(m.group(3)), int(m.group(4) or 0)
    if h > 23 or mi > 59 or s > 59:
        return None
    return (day + dt.timedelta(hours=h, minutes=mi, seconds=s)).replace(tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hourly_sentiment_stream(spark, scratch, scale):
    root = data_root(scale)
    archive = tables.news_corpus(spark, root)
    symbols = tables.tickers(spark, root)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "hourly")

    def start():
        return hourly_sentiment.start_hourly_sentiment(spark, landing, archive.schema, symbols,
                                                       out, os.path.join(scratch, "ckpt"))

    _land_in_slices(archive, "ingested_at", landing, start)
    got = hourly_sentiment.read_hourly(spark, out)

    known = {t["symbol"] for t in pq.read_table(os.path.join(root, "tickers.parquet")).to_pylist()}
    groups = defaultdict(list)
    for a in pq.read_table(os.path.join(root, "news_corpus.parquet")).to_pylist():
        pub = _publish(a["time_published"])
        if pub is None or a["ingested_at"] - pub > dt.timedelta(hours=24):
            continue
        hour = pub.replace(minute=0, second=0, microsecond=0).replace(tzinfo=None)
        for sym in set(a["tickers"] or []):
            if sym in known:
                groups[(sym, hour)].append(a["overall_sentiment_score"])
    expected = []
    for (sym, hour), scores in groups.items():
        present = [s for s in scores if s is not None]
        expected.append((sym, hour, len(scores), sum(present) / len(present) if present else None))
    rows = [(r[0], r[1].astimezone(dt.timezone.utc).replace(tzinfo=None)
             if r[1].tzinfo else r[1], r[2], r[3]) for r in spark_rows(got)]
    assert_rows_equal(got.columns, rows, ["Stock", "hour", "n_articles", "avg_score"], expected)


def _response(number, hour, content):
    return (number, dt.datetime(2024, 1, 20, hour), json.dumps(content))


@pytest.mark.parametrize("cuts", [[1, 1, 1, 1, 1, 1, 1, 1], [8], [3, 5]])
@pytest.mark.parametrize("backwards", [False, True])
def test_live_trend_takes_back_what_newer_responses_replace(spark, scratch, cuts, backwards):
    """Responses made up for the test; every cut, order and restart gives one chart."""
    close = lambda days: {schemas.SERIES_KEY: {
        f"2024-01-{day:02d}": {schemas.ADJUSTED_CLOSE_KEY: value} for day, value in days.items()}}
    item = lambda day, score: {"time_published": f"202401{day:02d}T1200", "overall_sentiment_score": score}
    landed = [
        ("prices", "AAA", None, _response(1, 1, close({8: "1.5", 9: "2.5", 10: "3.5"}))),
        ("prices", "AAA", None, _response(2, 5, close({8: "1.25", 9: "n/a", 11: "0"}))),
        ("prices", "BBB", None, _response(3, 1, {"Note": "quota"})),
        ("news", "AAA", 8, _response(4, 2, {"feed": [item(8, 0.5), item(8, "0.25"), item(10, 0.5)]})),
        ("news", "AAA", 8, _response(5, 4, {"feed": [item(8, 0.5), item(8, None), {"title": "undated"}]})),
        ("news", "AAA", 8, _response(6, 6, {"Note": "quota"})),
        ("news", "AAA", 15, _response(7, 3, {"feed": [item(8, -0.5), item(9, 1)]})),
        ("news", "BBB", 8, _response(8, 3, {"feed": [item(8, 1)]}))]
    if backwards:
        landed.reverse()
    kind = {"prices": "payload_id bigint, requested_at timestamp, body string, symbol string",
            "news": "payload_id bigint, requested_at timestamp, body string, symbol string, week_start date"}
    empty = {name: spark.createDataFrame([], schema) for name, schema in kind.items()}
    folder = lambda name: os.path.join(scratch, name)
    for name, rows in empty.items():
        rows.write.parquet(folder(name))
    for cut in cuts:
        now, landed = landed[:cut], landed[cut:]
        for name, symbol, week, response in now:
            row = (*response, symbol, dt.date(2024, 1, week)) if week else (*response, symbol)
            spark.createDataFrame([row], kind[name]).write.mode("append").parquet(folder(name))
        live_trend.start_live_trend(spark, folder("prices"), folder("news"), empty["prices"].schema,
                                    empty["news"].schema, folder("trend"), folder("checkpoint")).awaitTermination()
    assert sorted(map(tuple, live_trend.read_trend(spark, folder("trend")).collect())) == [
        ("AAA", dt.date(2024, 1, 8), 1.25, 0.0, 3), ("AAA", dt.date(2024, 1, 10), 3.5, None, 0)]
