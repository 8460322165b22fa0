"""Payload decoders against a plain-Python reading of the same responses."""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, data_root, spark_rows
from tickerlens.operators import ingest

SERIES = "Time Series (Daily)"
CLOSE = "5. adjusted close"


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _obj(body):
    if body is None or body == "":
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _iso(text):
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _compact(text):
    if not isinstance(text, str) or not re.match(r"[0-9]{8}", text):
        return None
    try:
        return dt.datetime.strptime(text[:8], "%Y%m%d").date()
    except ValueError:
        return None


def _float(value):
    if value is None:
        return None
    try:
        return float(str(value).strip())
    except ValueError:
        return None


def _reason(body, obj, key, missing):
    if body is None or body == "":
        return "no_response"
    if obj is None:
        return "malformed_json"
    ok = isinstance(obj.get(key), dict if key == SERIES else list)
    return None if ok else missing


SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_decode_and_flatten_prices(spark, scale):
    root = data_root(scale)
    rows = _table(root, "price_payloads")
    decoded, flat, rejects = [], [], []
    for r in rows:
        obj = _obj(r["body"])
        series = obj.get(SERIES) if obj else None
        series = series if isinstance(series, dict) else None
        days = [d for d in (_iso(k) for k in series)] if series is not None else []
        valid_days = [d for d in days if d]
        decoded.append((r["payload_id"], r["symbol"], series is not None,
                        len(series) if series is not None else None,
                        max(valid_days) if valid_days else None))
        for k, v in (series or {}).items():
            if _iso(k):
                flat.append((r["payload_id"], r["symbol"], _iso(k), _float(v.get(CLOSE))))
        reason = _reason(r["body"], obj, SERIES, "missing_series")
        if reason:
            rejects.append((r["payload_id"], r["symbol"], reason))
    fetched = {r["symbol"] for r in rows}
    for t in _table(root, "tickers"):
        if t["symbol"] not in fetched:
            rejects.append((None, t["symbol"], "no_response"))

    got = ingest.decode_price_payloads_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got),
                      ["payload_id", "symbol", "has_series", "n_days", "last_day"], decoded)
    got = ingest.flatten_prices_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got), ["payload_id", "Stock", "Day", "Value"], flat)
    got = ingest.price_rejects_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got), ["payload_id", "symbol", "reason"], rejects)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_and_flatten_news(spark, scale):
    root = data_root(scale)
    decoded, articles, rejects = [], [], []
    n_items = 0
    for r in _table(root, "news_payloads"):
        obj = _obj(r["body"])
        feed = obj.get("feed") if obj else None
        feed = feed if isinstance(feed, list) else None
        decoded.append((r["payload_id"], r["symbol"], r["week_start"], feed is not None,
                        len(feed) if feed is not None else None))
        reason = _reason(r["body"], obj, "feed", "missing_feed")
        if reason:
            rejects.append((r["payload_id"], r["symbol"], r["week_start"], None, reason))
        for pos, item in enumerate(feed or []):
            n_items += 1
            day = _compact(item.get("time_published"))
            if day is None:
                rejects.append((r["payload_id"], r["symbol"], r["week_start"], pos, "bad_item"))
                continue
            articles.append((r["payload_id"], pos, r["symbol"], item["time_published"], day,
                             item.get("url"), item.get("title"),
                             _float(item.get("overall_sentiment_score")), 1))

    got = ingest.decode_news_payloads_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got),
                      ["payload_id", "symbol", "week_start", "has_feed", "n_items"], decoded)
    got = ingest.flatten_articles_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got),
                      ["payload_id", "item_pos", "Stock", "Time", "Day", "URL", "Title",
                       "Sentiment", "Record_Count"], articles)
    got = ingest.news_rejects_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got),
                      ["payload_id", "symbol", "week_start", "item_pos", "reason"], rejects)
    # Every feed item is either an article or a bad item.
    assert len(articles) + sum(1 for r in rejects if r[4] == "bad_item") == n_items


@pytest.mark.parametrize("scale", SCALES)
def test_latest_prices_and_revisions(spark, scale):
    root = data_root(scale)
    names = {t["symbol"]: t["company"] for t in _table(root, "tickers")}
    usable = []
    for r in _table(root, "price_payloads"):
        obj = _obj(r["body"])
        series = obj.get(SERIES) if obj else None
        if isinstance(series, dict):
            usable.append((r["symbol"], r["requested_at"], r["payload_id"], series))
    latest = {}
    for sym, at, pid, series in usable:
        if sym not in latest or (at, pid) > latest[sym][:2]:
            latest[sym] = (at, pid, series)
    lo, hi = dt.date(2023, 1, 2), dt.date(2024, 12, 30)
    expected = []
    for sym, (_, _, series) in latest.items():
        if sym not in names:
            continue
        for k, v in series.items():
            d = _iso(k)
            if d and lo <= d < hi:
                expected.append((names[sym], sym, d, _float(v.get(CLOSE))))
    got = ingest.latest_prices_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got), ["Stock_Name", "Stock", "Day", "Value"],
                      expected)

    import numpy as np
    revisions = []
    by_symbol = {}
    for sym, at, pid, series in usable:
        by_symbol.setdefault(sym, []).append((at, pid, series))
    for sym, fetches in by_symbol.items():
        fetches.sort(key=lambda f: (f[0], f[1]))
        for (_, old_id, old), (_, new_id, new) in zip(fetches, fetches[1:]):
            for k, v in new.items():
                d = _iso(k)
                if not d or k not in old:
                    continue
                a, b = _float(old[k].get(CLOSE)), _float(v.get(CLOSE))
                if a is None or b is None:
                    continue
                a32, b32 = float(np.float32(a)), float(np.float32(b))
                if a32 != b32 and not (math.isnan(a32) and math.isnan(b32)):
                    revisions.append((sym, d, old_id, new_id, a32, b32))
    got = ingest.price_revisions_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got),
                      ["symbol", "Day", "old_payload_id", "new_payload_id", "old_value",
                       "new_value"], revisions)


@pytest.mark.parametrize("scale", SCALES)
def test_news_coverage(spark, scale):
    root = data_root(scale)
    batches = {}
    for r in _table(root, "news_payloads"):
        key = (r["symbol"], r["week_start"])
        b = batches.setdefault(key, {"n": 0, "best": None})
        b["n"] += 1
        obj = _obj(r["body"])
        feed = obj.get("feed") if obj else None
        if isinstance(feed, list):
            cand = (r["requested_at"], r["payload_id"], len(feed))
            if b["best"] is None or cand > b["best"]:
                b["best"] = cand
    expected = [(s, w, b["best"][2], b["best"][2] >= 200, b["n"])
                for (s, w), b in batches.items() if b["best"]]
    got = ingest.news_coverage_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got),
                      ["symbol", "week_start", "n_items", "capped", "n_requests"], expected)


def _pearson(xs, ys):
    n = len(xs)
    if n < 2:
        return None
    mx, my = sum(xs) / n, sum(ys) / n
    cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / (n - 1)
    vx = sum((x - mx) ** 2 for x in xs) / (n - 1)
    vy = sum((y - my) ** 2 for y in ys) / (n - 1)
    return None if vx == 0 or vy == 0 else cov / math.sqrt(vx * vy)


@pytest.mark.parametrize("scale", SCALES + ["sf0.01"])
def test_ticker_score_gap(spark, scale):
    root = data_root(scale)
    latest = {}
    for r in _table(root, "news_payloads"):
        obj = _obj(r["body"])
        feed = obj.get("feed") if obj else None
        if isinstance(feed, list):
            key = (r["symbol"], r["week_start"])
            cand = (r["requested_at"], r["payload_id"], feed)
            if key not in latest or cand[:2] > latest[key][:2]:
                latest[key] = cand
    items = set()
    for (symbol, _), (_, _, feed) in latest.items():
        for item in feed:
            own = [t for t in item.get("ticker_sentiment") or []
                   if isinstance(t, dict) and t.get("ticker") == symbol]
            overall = _float(item.get("overall_sentiment_score"))
            ticker = _float(own[0].get("ticker_sentiment_score")) if own else None
            if overall is None or ticker is None or math.isnan(overall) or math.isnan(ticker):
                continue
            items.add((symbol, item.get("url"), item.get("time_published"), item.get("title"),
                       overall, ticker))
    per_symbol = {}
    for symbol, *_, overall, ticker in items:
        per_symbol.setdefault(symbol, []).append((overall, ticker))
    expected = []
    for symbol, pairs in per_symbol.items():
        overall = [p[0] for p in pairs]
        ticker = [p[1] for p in pairs]
        n = len(pairs)
        expected.append((symbol, n, sum(overall) / n, sum(ticker) / n,
                         sum(t - o for o, t in pairs) / n, _pearson(ticker, overall)))
    got = ingest.ticker_score_gap_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got),
                      ["symbol", "n_items", "mean_overall", "mean_ticker", "mean_gap", "r"],
                      expected)
    assert any(r[5] is not None for r in expected)
