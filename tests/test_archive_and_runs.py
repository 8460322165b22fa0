"""Archive and run jobs against plain-Python versions over the same rows."""

import datetime as dt
import json
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, data_root, duck_rows, spark_rows
from tickerlens.operators import batches, corpus, correlation, staged
from tickerlens.sources import tables

SCALES = ["sf0.001", "odd"]


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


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


def _batches(root, only_open=False):
    known = {t["symbol"] for t in _table(root, "tickers")}
    out = []
    for run in _table(root, "flow_runs"):
        if only_open and run["state"] == "COMPLETED":
            continue
        lo, hi = _iso(run["from_date"]), _iso(run["to_date"])
        if lo is None or hi is None:
            continue
        weeks = [lo]
        while weeks[-1] + dt.timedelta(days=7) < hi:
            weeks.append(weeks[-1] + dt.timedelta(days=7))
        for sym in sorted({s for s in run["symbols"] if s in known}):
            for w in weeks:
                out.append((run["run_id"], sym, w))
    return out


def _has_tech(topics):
    return topics is not None and any(
        t is not None and t.strip(" ").lower() == "technology" for t in topics)


def _batch_articles(root):
    arts = []
    for a in _table(root, "news_corpus"):
        day = _compact(a["time_published"])
        if day is None or not _has_tech(a["topics"]):
            continue
        arts.append((a, day))
    by_sym_day = defaultdict(list)
    for a, day in arts:
        for sym in set(a["tickers"] or []):
            by_sym_day[(sym, day)].append(a)
    rows = []
    for run_id, sym, w in _batches(root):
        for i in range(5):
            for a in by_sym_day.get((sym, w + dt.timedelta(days=i)), []):
                rows.append((run_id, sym, w, a))
    return rows


@pytest.mark.parametrize("scale", SCALES + ["sf0.01"])
def test_select_and_cap_batches(spark, scale):
    root = data_root(scale)
    rows = _batch_articles(root)
    expected = [(r, s, w, a["article_id"]) for r, s, w, a in rows]
    got = corpus.select_batch_articles_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got),
                      ["run_id", "symbol", "week_start", "article_id"], expected)

    groups = defaultdict(list)
    for r, s, w, a in rows:
        groups[(r, s, w)].append(a)
    capped = []
    for (r, s, w), arts in groups.items():
        arts = sorted(arts, key=lambda a: (a["url"], a["article_id"]))
        arts = sorted(arts, key=lambda a: a["time_published"], reverse=True)
        capped += [(r, s, w, a["article_id"], a["time_published"]) for a in arts[:200]]
    got = corpus.cap_batches_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got),
                      ["run_id", "symbol", "week_start", "article_id", "time_published"], capped)


@pytest.mark.parametrize("limit", [None, 1, 3])
def test_cap_batches_other_limits(spark, limit):
    root = data_root("odd")
    groups = defaultdict(list)
    for r, s, w, a in _batch_articles(root):
        groups[(r, s, w)].append(a)
    capped = []
    for (r, s, w), arts in groups.items():
        arts = sorted(arts, key=lambda a: (a["url"], a["article_id"]))
        arts = sorted(arts, key=lambda a: a["time_published"], reverse=True)
        capped += [(r, s, w, a["article_id"], a["time_published"]) for a in arts[:limit]]
    got = corpus.cap_batches(tables.news_corpus(spark, root), tables.flow_runs(spark, root),
                             tables.tickers(spark, root), limit=limit)
    assert_rows_equal(got.columns, spark_rows(got),
                      ["run_id", "symbol", "week_start", "article_id", "time_published"], capped)
    if limit is None:
        assert len(capped) == len(_batch_articles(root))


def _feed_len(body):
    if not body:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("feed"), list):
        return None
    return len(obj["feed"])


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_resume_runs_and_audit(spark, scale):
    root = data_root(scale)
    landed = defaultdict(list)
    for p in _table(root, "news_payloads"):
        landed[(p["run_id"], p["symbol"], p["week_start"])].append(
            (p["requested_at"], p["payload_id"], _feed_len(p["body"])))
    done = {k for k, v in landed.items() if any(n is not None for _, _, n in v)}
    expected = [b for b in _batches(root, only_open=True) if b not in done]
    got = batches.resume_runs_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got), ["run_id", "symbol", "week_start"], expected)

    planned = defaultdict(int)
    for run_id, _, _ in _batches(root):
        planned[run_id] += 1
    audit = []
    for run in _table(root, "flow_runs"):
        rid = run["run_id"]
        mine = {k: v for k, v in landed.items() if k[0] == rid}
        usable = {k: max((t, p, n) for t, p, n in v if n is not None)
                  for k, v in mine.items() if any(n is not None for _, _, n in v)}
        audit.append((rid, run["state"], planned[rid], len(mine), len(usable),
                      sum(n for _, _, n in usable.values())))
    got = batches.run_audit_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got),
                      ["run_id", "state", "planned", "landed", "usable", "n_items"], audit)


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


@pytest.mark.parametrize("scale", SCALES)
def test_late_article_audit(spark, scale):
    root = data_root(scale)
    expected = []
    for a in _table(root, "news_corpus"):
        pub = _publish(a["time_published"])
        if pub is None:
            continue
        delay = a["ingested_at"] - pub
        if delay > dt.timedelta(hours=24):
            expected.append((a["article_id"], math.floor(delay / dt.timedelta(hours=1))))
    got = corpus.late_article_audit_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got), ["article_id", "delay_hours"], expected)


@pytest.mark.parametrize("scale", SCALES + ["sf0.01"])
def test_approx_distinct_articles_within_five_percent(spark, scale):
    root = data_root(scale)
    known = {t["symbol"] for t in _table(root, "tickers")}
    urls = defaultdict(set)
    for a in _table(root, "news_corpus"):
        day = _compact(a["time_published"])
        if day is None:
            continue
        for sym in set(a["tickers"] or []):
            if sym in known:
                urls[(sym, day.replace(day=1))].add(a["url"])
    got = {(r[0], r[1]): r[2] for r in spark_rows(corpus.approx_distinct_articles_job(spark, root))}
    assert set(got) == set(urls)
    for key, exact in urls.items():
        assert abs(got[key] - len(exact)) <= 0.05 * len(exact), (key, got[key], len(exact))


def _clusters(rows):
    parent = {r["article_id"]: r["article_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for r in rows:
        keys = []
        if r["url"] is not None:
            keys.append(("u", r["url"]))
        title = (r["title"] or "").strip(" ").lower()
        if title:
            keys.append(("t", title))
        for k in keys:
            if k in first:
                union(first[k], r["article_id"])
            else:
                first[k] = r["article_id"]
    members = defaultdict(list)
    for aid in parent:
        members[find(aid)].append(aid)
    out = []
    for ids in members.values():
        out += [(aid, min(ids), len(ids)) for aid in ids]
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_article_clusters(spark, scale):
    root = data_root(scale)
    expected = _clusters(_table(root, "news_corpus"))
    got = corpus.article_clusters_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got),
                      ["article_id", "cluster_id", "cluster_size"], expected)


def test_article_clusters_links_transitively(spark):
    # Made-up archive rows: 1-2 share a url, 2-3 a title (case and spaces
    # differ), 4 has an empty title and links to nothing, 5-6 share a title.
    rows = [(1, "u1", "Alpha"), (2, "u1", " beta "), (3, "u3", "BETA"), (4, "u4", ""),
            (5, "u5", "Gamma"), (6, "u6", "gamma"), (7, "u7", None)]
    df = spark.createDataFrame(rows, "article_id bigint, url string, title string")
    got = spark_rows(corpus.article_clusters(df))
    assert_rows_equal(["a", "c", "n"], got, ["a", "c", "n"],
                      [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 2), (6, 5, 2),
                       (7, 7, 1)])


@pytest.mark.parametrize("scale", SCALES + ["sf0.01"])
def test_ewma_sentiment(spark, scale):
    root = data_root(scale)
    sums = defaultdict(lambda: [0.0, 0])
    for f in _table(root, "fact_history"):
        s = sums[(f["Stock"], f["Day"])]
        s[0] += f["Sentiment"]
        s[1] += f["Record_Count"]
    series = defaultdict(list)
    for (stock, day), (s, n) in sums.items():
        if n:
            series[stock].append((day, s / n))
    expected = []
    for stock, days in series.items():
        e = None
        for day, x in sorted(days):
            e = x if e is None else 0.3 * x + 0.7 * e
            expected.append((stock, day, x, e))
    got = correlation.ewma_sentiment_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got), ["Stock", "Day", "avg_sentiment", "ewma"],
                      expected)


def test_ewma_long_series_crosses_blocks(spark):
    # A made-up series longer than two blocks, to exercise the block carry.
    n = 700
    xs = [math.sin(i / 7.0) for i in range(n)]
    start = dt.date(2020, 1, 1)
    df = spark.createDataFrame([("S", start + dt.timedelta(days=i), x) for i, x in enumerate(xs)],
                               "Stock string, Day date, v double")
    got = sorted(spark_rows(correlation.ewma(df, "v").select("Day", "ewma")))
    e = None
    for (day, value), x in zip(got, xs):
        e = x if e is None else 0.3 * x + 0.7 * e
        assert math.isclose(value, e, rel_tol=1e-9, abs_tol=1e-12)


# Per stock and staged day with a valid price: the return from the previous
# such day (NULL on the first), the newest staged file winning a repeated day.
RETURNS_SQL = """
WITH v AS (
  SELECT Stock, "Day", max_by("Value", (source_file, "Value")) AS "Value"
  FROM price_rows WHERE "Value" > 0 AND NOT isnan("Value") GROUP BY Stock, "Day")
SELECT Stock, "Day",
       CAST("Value" AS DOUBLE) / CAST(lag("Value") OVER (PARTITION BY Stock ORDER BY "Day") AS DOUBLE)
         - 1 AS ret
FROM v
"""


@pytest.mark.parametrize("scale", SCALES + ["sf0.01"])
def test_sentiment_surprise(spark, scale):
    root = data_root(scale)
    sums = defaultdict(lambda: [0.0, 0])
    for f in _table(root, "fact_history"):
        s = sums[(f["Stock"], f["Day"])]
        s[0] += f["Sentiment"]
        s[1] += f["Record_Count"]
    series = defaultdict(list)
    for (stock, day), (s, n) in sums.items():
        if n:
            series[stock].append((day, s / n))
    returns = defaultdict(list)
    for stock, day, ret in duck_rows(root, RETURNS_SQL)[1]:
        returns[stock].append((day, ret))
    expected = []
    for stock, days in series.items():
        later = sorted(returns[stock])
        e = None
        for day, x in sorted(days):
            nxt = next((ret for d, ret in later if d > day), None)
            expected.append((stock, day, x, e, None if e is None else x - e, nxt))
            e = x if e is None else 0.3 * x + 0.7 * e
    got = correlation.sentiment_surprise_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got),
                      ["Stock", "Day", "avg_sentiment", "prior_ewma", "surprise", "next_return"],
                      expected)
    assert any(r[4] is not None and r[5] is not None for r in expected)


@pytest.mark.parametrize("alpha", [0.01, 0.3, 0.9, 0.99])
def test_ewma_is_exact_for_any_smoothing(spark, alpha):
    # A made-up series of 1,500 days for two stocks: long enough to span
    # many blocks for every smoothing factor.
    n = 1500
    start = dt.date(2020, 1, 1)
    series = {"S": [math.sin(i / 7.0) for i in range(n)],
              "T": [math.cos(i / 3.0) + 0.5 for i in range(n)]}
    df = spark.createDataFrame(
        [(k, start + dt.timedelta(days=i), x) for k, xs in series.items() for i, x in enumerate(xs)],
        "Stock string, Day date, v double")
    got = {(r[0], r[1]): r[2] for r in spark_rows(
        correlation.ewma(df, "v", alpha).select("Stock", "Day", "ewma"))}
    assert len(got) == 2 * n
    for k, xs in series.items():
        e = None
        for i, x in enumerate(xs):
            e = x if e is None else alpha * x + (1 - alpha) * e
            assert math.isclose(got[(k, start + dt.timedelta(days=i))], e,
                                rel_tol=1e-9, abs_tol=1e-12), (k, i)


@pytest.mark.parametrize("scale", SCALES)
def test_sentiment_quantiles_rank_within_one_percent(spark, scale):
    root = data_root(scale)
    groups = defaultdict(list)
    for a in _table(root, "article_rows"):
        s = a["Sentiment"]
        if s is None or math.isnan(s):
            continue
        groups[(a["Stock"], a["Day"].replace(day=1))].append(s)
    got = {(r[0], r[1]): r[2:] for r in spark_rows(staged.sentiment_quantiles_job(spark, root))}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for p, v in zip((0.1, 0.5, 0.9), got[key]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (key, v)
            exact = p * n
            assert min(abs(r - exact) for r in ranks) <= 0.01 * n + 1, (key, p, v)


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_stale_prices(spark, scale):
    from tickerlens.operators import audit

    root = data_root(scale)
    known = {t["symbol"] for t in _table(root, "tickers")}
    newest = {}
    for run in _table(root, "flow_runs"):
        for sym in set(run["symbols"]):
            if sym in known:
                key = (run["started_at"], run["run_id"])
                if sym not in newest or key > newest[sym]:
                    newest[sym] = key
    best = {}
    for p in _table(root, "price_payloads"):
        body = p["body"]
        try:
            obj = json.loads(body) if body else None
        except ValueError:
            obj = None
        series = obj.get("Time Series (Daily)") if isinstance(obj, dict) else None
        if not isinstance(series, dict):
            continue
        days = [d for d in (_iso(k) for k in series) if d]
        cand = (p["requested_at"], p["payload_id"], max(days) if days else None)
        if p["symbol"] not in best or cand[:2] > best[p["symbol"]][:2]:
            best[p["symbol"]] = cand
    expected = []
    for sym, (started, run_id) in newest.items():
        b = best.get(sym)
        if b is None or b[0] < started:
            expected.append((sym, run_id, started, b[0] if b else None, b[2] if b else None))
    got = audit.stale_prices_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got),
                      ["symbol", "run_id", "run_started_at", "last_fetch", "last_day"], expected)


def test_article_clusters_long_chain_settles_quickly(spark):
    # Made-up chain: article i shares a url with one neighbour and a title
    # with the other, so the component's diameter is the number of articles.
    n = 512
    rows = [(i, f"u{i // 2}", f"t{(i + 1) // 2}") for i in range(n)]
    df = spark.createDataFrame(rows, "article_id bigint, url string, title string")
    got = corpus.article_clusters(df)
    assert {tuple(r) for r in got.select("cluster_id", "cluster_size").distinct().collect()} == \
        {(0, n)}


def _lead_lag(rows):
    cluster = {aid: cid for aid, cid, _ in _clusters(rows)}
    first = {}
    for r in rows:
        pub = _publish(r["time_published"])
        if r["source_domain"] is None or pub is None:
            continue
        key = (cluster[r["article_id"]], r["source_domain"])
        first[key] = min(first.get(key, pub), pub)
    stories = defaultdict(dict)
    for (cid, domain), t in first.items():
        stories[cid][domain] = t
    leads = defaultdict(list)
    for domains in stories.values():
        for domain, t in domains.items():
            others = [v for d, v in domains.items() if d != domain]
            if others:
                leads[domain].append((min(others) - t).total_seconds() / 3600)
    return [(d, len(v), sum(1 for x in v if x > 0), sum(v) / len(v), min(v), max(v))
            for d, v in leads.items()]


LEAD_LAG_COLUMNS = ["source_domain", "n_stories", "n_broke", "avg_lead_hours",
                    "min_lead_hours", "max_lead_hours"]


@pytest.mark.parametrize("scale", SCALES)
def test_source_lead_lag(spark, scale):
    root = data_root(scale)
    got = corpus.source_lead_lag_job(spark, root)
    assert_rows_equal(got.columns, spark_rows(got), LEAD_LAG_COLUMNS,
                      _lead_lag(_table(root, "news_corpus")))


def test_source_lead_lag_made_up_stories(spark):
    # Made-up archive rows. Story A (url a): x at 09:00, y at 10:30, x again
    # at 08:00, z with a junk time. Story B (title "Tie"): x and y at the same
    # minute. Story C: one domain only. Story D: its second article has no
    # domain.
    rows = [
        (1, "20240102T0900", "a", "First", "x"),
        (2, "20240102T103000", "a", "Other", "y"),
        (3, "20240102T0800", "a2", "first", "x"),
        (4, "junk", "a", None, "z"),
        (5, "20240103T1200", "b1", "Tie", "x"),
        (6, "20240103T120000", "b2", " tie ", "y"),
        (7, "20240104T0000", "c", None, "x"),
        (8, "20240104T0100", "c", None, "x"),
        (9, "20240105T0000", "d", None, "y"),
        (10, "20240104T0000", "d", None, None),
    ]
    df = spark.createDataFrame(
        rows, "article_id bigint, time_published string, url string, title string, "
              "source_domain string")
    got = corpus.source_lead_lag(df, corpus.article_clusters(df))
    assert_rows_equal(got.columns, spark_rows(got), LEAD_LAG_COLUMNS,
                      [("x", 2, 1, 1.25, 0.0, 2.5), ("y", 2, 0, -1.25, -2.5, 0.0)])
    dicts = [dict(zip(["article_id", "time_published", "url", "title", "source_domain"], r))
             for r in rows]
    assert_rows_equal(LEAD_LAG_COLUMNS, _lead_lag(dicts), LEAD_LAG_COLUMNS,
                      [("x", 2, 1, 1.25, 0.0, 2.5), ("y", 2, 0, -1.25, -2.5, 0.0)])


def _score_bias(rows):
    cluster = {aid: cid for aid, cid, _ in _clusters(rows)}
    stories = defaultdict(lambda: defaultdict(list))
    for r in rows:
        score = r["overall_sentiment_score"]
        if r["source_domain"] is None or score is None or math.isnan(score):
            continue
        stories[cluster[r["article_id"]]][r["source_domain"]].append(float(score))
    acc = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for domains in stories.values():
        for domain, scores in domains.items():
            others = [x for d, v in domains.items() if d != domain for x in v]
            if not others:
                continue
            other_mean = sum(others) / len(others)
            a = acc[domain]
            a[0] += len(scores)
            a[1] += 1
            a[2] += sum(scores)
            a[3] += len(scores) * other_mean
    return [(d, n, k, s / n, o / n, (s - o) / n) for d, (n, k, s, o) in acc.items()]


SCORE_BIAS_COLUMNS = ["source_domain", "n_articles", "n_stories", "avg_score",
                      "avg_other_score", "avg_bias"]


@pytest.mark.parametrize("scale", SCALES)
def test_outlet_score_bias(spark, scale):
    root = data_root(scale)
    got = corpus.outlet_score_bias_job(spark, root)
    expected = _score_bias(_table(root, "news_corpus"))
    assert expected
    assert_rows_equal(got.columns, spark_rows(got), SCORE_BIAS_COLUMNS, expected)


def test_outlet_score_bias_made_up_stories(spark):
    # Made-up archive rows. Story A (url a): x scores 0.5 and 0.3, y 0.1, and
    # a y article without a score. Story B (url b): y only. Story C (url c):
    # x 0.2 beside a NaN score on z and an article without a domain.
    rows = [
        (1, "a", "x", 0.5), (2, "a", "x", 0.3), (3, "a", "y", 0.1), (4, "a", "y", None),
        (5, "b", "y", 0.9), (6, "c", "x", 0.2), (7, "c", "z", float("nan")),
        (8, "c", None, -0.4),
    ]
    df = spark.createDataFrame(
        rows, "article_id bigint, url string, source_domain string, "
              "overall_sentiment_score float").withColumn("title", F.lit(None).cast("string"))
    got = corpus.outlet_score_bias(df, corpus.article_clusters(df))
    expected = [("x", 2, 1, 0.4, 0.1, 0.3), ("y", 1, 1, 0.1, 0.4, -0.3)]
    assert_rows_equal(got.columns, spark_rows(got), SCORE_BIAS_COLUMNS, expected, tol=1e-6)
