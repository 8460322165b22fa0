"""Responses landed as files read into the same rows the decoders expect,
and the batch key's inverse."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, spark_rows
from tickerlens.functions.dates import batch_key, batch_key_symbol
from tickerlens.operators import ingest
from tickerlens.sources import landed


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_landed_price_and_news_files(spark, scratch):
    # Made-up responses in the landing layout: a pretty-printed body that
    # spans lines, a class-share symbol, an all-digit symbol, a quota note,
    # a truncated body and a zero-byte file.
    prices = os.path.join(scratch, "prices")
    series = {"Time Series (Daily)": {"2024-01-08": {"5. adjusted close": "10.5"},
                                      "2024-01-09": {"5. adjusted close": "n/a"}}}
    _write(f"{prices}/Stock=BRX_B/r1.json", json.dumps(series, indent=2))
    _write(f"{prices}/Stock=0788/r1.json", json.dumps(series))
    _write(f"{prices}/Stock=KRYO/r1.json", '{"Note": "quota"}')
    _write(f"{prices}/Stock=ZEPH/r1.json", '{"Time Series (Daily)": {"2024-01')
    _write(f"{prices}/Stock=NVLT/r1.json", "")
    responses = landed.read_price_responses(spark, prices)
    assert responses.columns == ["payload_id", "symbol", "requested_at", "body"]
    flat = ingest.flatten_prices(responses).select("Stock", "Day", "Value")
    assert_rows_equal(flat.columns, spark_rows(flat), ["Stock", "Day", "Value"],
                      [("BRX_B", dt.date(2024, 1, 8), 10.5), ("BRX_B", dt.date(2024, 1, 9), None),
                       ("0788", dt.date(2024, 1, 8), 10.5), ("0788", dt.date(2024, 1, 9), None)])
    symbols = spark.createDataFrame(
        [(s, s) for s in ["BRX_B", "0788", "KRYO", "ZEPH", "NVLT"]], "symbol string, company string")
    rejects = ingest.price_rejects(responses, symbols).select("symbol", "reason")
    assert sorted(spark_rows(rejects)) == [("KRYO", "missing_series"), ("NVLT", "no_response"),
                                           ("ZEPH", "malformed_json")]

    news = os.path.join(scratch, "news")
    feed = {"feed": [{"time_published": "20240108T093000", "url": "u1", "title": "a, \"b\"",
                      "overall_sentiment_score": 0.5},
                     {"time_published": "junk", "url": "u2"},
                     {"time_published": "20240109T1000", "url": "u3",
                      "overall_sentiment_score": "-0.25"}]}
    _write(f"{news}/Stock=BRX_B/week_start=2024-01-08/r1.json", json.dumps(feed))
    _write(f"{news}/Stock=BRX_B/week_start=2024-01-15/r1.json", '{"feed": []}')
    responses = landed.read_news_responses(spark, news)
    arts = ingest.flatten_articles(responses).select("Stock", "item_pos", "Day", "URL", "Title",
                                                      "Sentiment")
    assert_rows_equal(arts.columns, spark_rows(arts),
                      ["Stock", "item_pos", "Day", "URL", "Title", "Sentiment"],
                      [("BRX_B", 0, dt.date(2024, 1, 8), "u1", 'a, "b"', 0.5),
                       ("BRX_B", 2, dt.date(2024, 1, 9), "u3", None, -0.25)])
    weeks = sorted(r.week_start for r in responses.select("week_start").collect())
    assert weeks == [dt.date(2024, 1, 8), dt.date(2024, 1, 15)]


def test_batch_key_round_trip(spark):
    # The symbol is the text before the last underscore, so class shares survive.
    df = spark.createDataFrame([("BRX_B", dt.date(2024, 1, 8)), ("0788", dt.date(2024, 1, 29)),
                                ("A_B_C", dt.date(2023, 12, 31))],
                               "symbol string, week_start date")
    keys = df.select("symbol", batch_key("symbol", "week_start").alias("key"))
    rows = spark_rows(keys.select("symbol", "key", batch_key_symbol(F.col("key")).alias("back")))
    assert ("BRX_B", "BRX_B_2024-01-08", "BRX_B") in rows
    assert all(r[0] == r[2] for r in rows)
