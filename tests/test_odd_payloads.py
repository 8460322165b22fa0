"""Responses with odd parts, made up for these tests: what is sound in them stays."""

import datetime as dt
import json

from tickerlens.operators import ingest
from tickerlens.sources import warehouse
from tickerlens.streaming import hourly_sentiment

GOOD = {"title": "t", "url": "u", "time_published": "20230102T101112"}
DAY = {"5. adjusted close": "12.5"}


def _news(spark, bodies):
    return spark.createDataFrame(
        [(i, "AAAA", dt.date(2023, 1, 2), body) for i, body in enumerate(bodies)],
        "payload_id bigint, symbol string, week_start date, body string")


def test_news_items_survive_odd_neighbours(spark):
    feed = json.dumps({"feed": [GOOD, "x"]})
    bodies = ["\n" + feed, "\t" + json.dumps({"feed": [GOOD]}), json.dumps({"feed": [GOOD]}) + " x",
              "{'feed': []}", json.dumps({"feed": "none"}), json.dumps({"feed": [GOOD]})[:-4], "[1]"]
    payloads = _news(spark, bodies)
    found = {r.payload_id: (r.has_feed, r.n_items)
             for r in ingest.decode_news_payloads(payloads).collect()}
    assert found == {0: (True, 2), 1: (True, 1), **{i: (False, None) for i in range(2, 7)}}
    articles = [(r.payload_id, r.item_pos) for r in ingest.flatten_articles(payloads).collect()]
    assert sorted(articles) == [(0, 0), (1, 0)]
    rejects = {(r.payload_id, r.item_pos, r.reason) for r in ingest.news_rejects(payloads).collect()}
    assert rejects == {(0, 1, "bad_item"), (4, None, "missing_feed"),
                       *((i, None, "malformed_json") for i in (2, 3, 5, 6))}


def test_price_days_survive_an_odd_day(spark):
    body = "\r\n" + json.dumps({"Time Series (Daily)": {"2023-01-03": "n/a", "2023-01-02": DAY}})
    payloads = spark.createDataFrame([(1, "AAAA", body)], "payload_id int, symbol string, body string")
    row = ingest.decode_price_payloads(payloads).first()
    assert (row.has_series, row.n_days, row.last_day) == (True, 2, dt.date(2023, 1, 3))
    values = {r.Day.day: r.Value for r in ingest.flatten_prices(payloads).collect()}
    assert values == {2: 12.5, 3: None}


def test_append_twice_to_an_unpartitioned_table(spark):
    fact = spark.createDataFrame(
        [(dt.date(2023, 1, 2), "AAAA", "A", 1.0, None, None, None, 0.0, 0)],
        "Day date, Stock string, Stock_Name string, Value float, Time string, URL string, "
        "Title string, Sentiment float, Record_Count int")
    fact.write.mode("overwrite").saveAsTable("loaded_fact")
    for _ in range(2):
        warehouse.append_fact(fact, "loaded_fact", as_table=True, partitions=())
    assert spark.table("loaded_fact").count() == 3


def test_an_article_from_the_future_does_not_hide_later_ones(spark, scratch):
    columns = "time_published string, tickers array<string>, overall_sentiment_score float, " \
              "ingested_at timestamp"
    at = lambda day: dt.datetime(2023, 1, day, 12, tzinfo=dt.timezone.utc)
    rows = [("20290101T000000", ["AAAA"], 0.5, at(2)), ("20230103T110000", ["AAAA"], 0.25, at(3)),
            ("20230104T110000", ["AAAA"], None, at(4))]
    symbols = spark.createDataFrame([("AAAA",)], "symbol string")
    for row in rows:
        landed = spark.createDataFrame([row], columns)
        landed.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        hourly_sentiment.start_hourly_sentiment(
            spark, f"{scratch}/landing", landed.schema, symbols, f"{scratch}/out",
            f"{scratch}/progress").awaitTermination()
    streamed = hourly_sentiment.read_hourly(spark, f"{scratch}/out").collect()
    at_once = hourly_sentiment.hourly_sentiment(spark.createDataFrame(rows, columns), symbols)
    assert sorted(map(str, streamed)) == sorted(map(str, at_once.collect())) and len(streamed) == 3
