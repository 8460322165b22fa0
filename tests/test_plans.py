"""End-to-end jobs: loading, reloading, running a period and staging CSV."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_matches_sql, assert_rows_equal, data_root, duck_rows, \
    spark_rows
from tickerlens import schemas
from tickerlens.operators import fact as fact_ops
from tickerlens.operators import ingest, staged
from tickerlens.plans import run_period, transform
from tickerlens.sources import staging, tables, warehouse

PERIOD_FACT_SQL = fact_ops.BUILD_FACT_SQL.replace(
    "WHERE \"Value\" > 0 AND NOT isnan(\"Value\")",
    "WHERE \"Value\" > 0 AND NOT isnan(\"Value\") "
    "AND source_file = 'stocks_df_2024-01-01_2024-01-29.csv'").replace(
    "      FROM article_rows)",
    "      FROM article_rows "
    "WHERE source_file = 'stocks_sentiment_df_2024-01-01_2024-01-29.csv')")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_staged_period_appends(spark, scratch, scale):
    root = data_root(scale)
    target = os.path.join(scratch, "fact_history")
    warehouse.append_fact(tables.fact_history(spark, root), target)
    appended = transform.load_staged_period(spark, root, target)
    assert_matches_sql(appended, root, PERIOD_FACT_SQL)
    assert appended.count() > 0
    # Loading the same period again appends a second copy.
    transform.load_staged_period(spark, root, target)
    cols, old = duck_rows(root, "SELECT * FROM fact_history")
    _, new = duck_rows(root, PERIOD_FACT_SQL)
    table = warehouse.read_fact(spark, target)
    assert_rows_equal(table.columns, spark_rows(table), cols, old + new + new)


def test_append_fact_to_other_formats_and_catalog_tables(spark, scratch):
    # Made-up warehouse rows: an article row and a placeholder on two days.
    rows = [(dt.date(2024, 1, 8), "AAA", "Alpha", 10.0, "20240108T1200", "u1", "t, \"q\"", 0.5, 1),
            (dt.date(2024, 1, 9), "AAA", "Alpha", 11.0, None, None, None, 0.0, 0)]
    fact = spark.createDataFrame(rows, schemas.FACT)
    orc = os.path.join(scratch, "orc")
    for _ in range(2):
        warehouse.append_fact(fact, orc, format="orc", compression="zstd")
    got = spark.read.schema(schemas.FACT).orc(orc).select(*schemas.FACT_COLUMNS)
    assert_rows_equal(got.columns, spark_rows(got), schemas.FACT_COLUMNS, rows + rows)
    name = f"fact_{os.path.basename(scratch).replace('-', '_')}"
    try:
        for _ in range(2):
            warehouse.append_fact(fact, name, as_table=True, path=os.path.join(scratch, "tbl"))
        got = spark.table(name).select(*schemas.FACT_COLUMNS)
        assert_rows_equal(got.columns, spark_rows(got), schemas.FACT_COLUMNS, rows + rows)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _reload_expected_sql():
    p = ("WITH p AS (SELECT \"Day\", Stock, Stock_Name, \"Value\" FROM price_rows "
         "WHERE \"Value\" > 0 AND NOT isnan(\"Value\") "
         "AND \"Day\" >= DATE '2024-01-01' AND \"Day\" < DATE '2024-01-29'), ")
    a = ("a AS (SELECT \"Day\", Stock, Stock_Name, \"Time\", URL, Title, "
         "CASE WHEN Sentiment IS NULL OR isnan(Sentiment) THEN CAST(0 AS FLOAT) "
         "ELSE Sentiment END AS Sentiment, coalesce(Record_Count, 0) AS Record_Count "
         "FROM article_rows WHERE \"Day\" >= DATE '2024-01-01' AND \"Day\" < DATE '2024-01-29') ")
    body = ("SELECT p.\"Day\", p.Stock, p.Stock_Name, p.\"Value\", a.\"Time\", a.URL, a.Title, "
            "coalesce(a.Sentiment, CAST(0 AS FLOAT)) AS Sentiment, "
            "coalesce(a.Record_Count, 0) AS Record_Count "
            "FROM p LEFT JOIN a ON p.\"Day\" = a.\"Day\" AND p.Stock = a.Stock "
            "AND p.Stock_Name = a.Stock_Name "
            "UNION ALL SELECT * FROM fact_history "
            "WHERE \"Day\" < DATE '2024-01-01' OR \"Day\" >= DATE '2024-01-29'")
    return p + a + body


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reload_period_replaces_only_the_period(spark, scratch, scale):
    root = data_root(scale)
    target = os.path.join(scratch, "fact_history")
    warehouse.append_fact(tables.fact_history(spark, root), target)
    first = spark_rows(transform.reload_period(spark, root, target))
    cols, expected = duck_rows(root, _reload_expected_sql())
    assert_rows_equal(schemas.FACT_COLUMNS, first, cols, expected)
    # Idempotent: a second reload leaves the same table.
    second = spark_rows(transform.reload_period(spark, root, target))
    assert_rows_equal(schemas.FACT_COLUMNS, second, cols, expected)


def test_reload_clears_period_days_without_new_rows(spark, scratch):
    # Made-up warehouse rows: one day inside the period that the staged rows
    # do not rebuild, one day outside it.
    rows = [(dt.date(2024, 1, 6), "AAA", "Alpha", 10.0, "20240106T1200", "u1", "t", 0.5, 1),
            (dt.date(2023, 12, 29), "AAA", "Alpha", 9.0, None, None, None, 0.0, 0)]
    old = spark.createDataFrame(rows, schemas.FACT)
    target = os.path.join(scratch, "fact_history")
    warehouse.append_fact(old, target)
    new = spark.createDataFrame(
        [(dt.date(2024, 1, 8), "AAA", "Alpha", 11.0, None, None, None, 0.0, 0)], schemas.FACT)
    for _ in range(2):
        warehouse.replace_period(spark, new, target, "2024-01-01", "2024-01-29")
        got = spark_rows(warehouse.read_fact(spark, target))
        assert sorted(r[0] for r in got) == [dt.date(2023, 12, 29), dt.date(2024, 1, 8)]


def test_quarantine_price_rows(spark, scratch):
    root = data_root("odd")
    got = transform.quarantine_price_rows_job(spark, root, os.path.join(scratch, "q"))
    assert_matches_sql(got, root, staged.QUARANTINE_PRICE_ROWS_SQL)


SERIES = "Time Series (Daily)"


def _obj(body):
    try:
        value = json.loads(body) if body else None
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _float(value):
    try:
        return None if value is None else float(str(value).strip())
    except ValueError:
        return None


def _expected_period(root, lo=dt.date(2024, 1, 1), hi=dt.date(2024, 1, 29)):
    names = {t["symbol"]: t["company"] for t in pq.read_table(
        os.path.join(root, "tickers.parquet")).to_pylist()}
    latest = {}
    for r in pq.read_table(os.path.join(root, "price_payloads.parquet")).to_pylist():
        obj = _obj(r["body"])
        if obj and isinstance(obj.get(SERIES), dict):
            key = (r["requested_at"], r["payload_id"])
            if r["symbol"] not in latest or key > latest[r["symbol"]][0]:
                latest[r["symbol"]] = (key, obj[SERIES])
    prices = []
    for sym, (_, series) in latest.items():
        for k, v in series.items():
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", k) and sym in names:
                d = dt.date.fromisoformat(k)
                if lo <= d < hi:
                    prices.append((names[sym], sym, d, _float(v.get("5. adjusted close"))))
    weeks = [lo + dt.timedelta(days=7 * i) for i in range(4)]
    feeds = {}
    for r in pq.read_table(os.path.join(root, "news_payloads.parquet")).to_pylist():
        obj = _obj(r["body"])
        if r["week_start"] in weeks and obj and isinstance(obj.get("feed"), list):
            key = (r["requested_at"], r["payload_id"])
            b = (r["symbol"], r["week_start"])
            if b not in feeds or key > feeds[b][0]:
                feeds[b] = (key, obj["feed"])
    articles = []
    for (sym, _), (_, feed) in feeds.items():
        for item in feed:
            t = item.get("time_published")
            if sym not in names or not isinstance(t, str) or not re.match(r"[0-9]{8}", t):
                continue
            try:
                day = dt.datetime.strptime(t[:8], "%Y%m%d").date()
            except ValueError:
                continue
            articles.append((names[sym], sym, t, day, item.get("url"), item.get("title"),
                             _float(item.get("overall_sentiment_score")), 1))
    return prices, articles


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_run_period_and_staging(spark, scratch, scale):
    root = data_root(scale)
    prices, articles = _expected_period(root)
    lake = os.path.join(scratch, "lake")

    got = run_period.stage_price_csv(spark, root, lake)
    assert_rows_equal(got.columns, spark_rows(got), schemas.PRICE_COLUMNS, prices)
    assert os.path.isdir(os.path.join(lake, "stocks_df_2024-01-01_2024-01-29.csv"))
    # Staging the same period again replaces the earlier folder.
    got = run_period.stage_price_csv(spark, root, lake)
    assert got.count() == len(prices)

    got = run_period.stage_article_csv(spark, root, lake)
    read_back = [a[:5] + (a[5] if a[5] != "" else None,) + a[6:] for a in articles]
    assert_rows_equal(got.columns, spark_rows(got), schemas.ARTICLE_COLUMNS, read_back)

    p = spark.createDataFrame(prices, schemas.PRICES)
    a = spark.createDataFrame(articles, schemas.ARTICLES)
    expected = spark_rows(fact_ops.build_fact(p, a))
    work = os.path.join(scratch, "run")
    got = run_period.run_period(spark, tables.price_payloads(spark, root),
                                tables.news_payloads(spark, root), tables.tickers(spark, root),
                                os.path.join(work, "fact"), os.path.join(work, "rejects"))
    assert_rows_equal(got.columns, spark_rows(got), schemas.FACT_COLUMNS, expected)
    stored = warehouse.read_fact(spark, os.path.join(work, "fact"))
    assert_rows_equal(stored.columns, spark_rows(stored), schemas.FACT_COLUMNS, expected)
    rejects = spark.read.parquet(os.path.join(work, "rejects", "price_rejects"))
    reported = ingest.price_rejects_job(spark, root)
    assert_rows_equal(rejects.columns, spark_rows(rejects), reported.columns, spark_rows(reported))
    # Facts built from the CSV staging are the same but for empty titles.
    staged_run = run_period.run_period(
        spark, tables.price_payloads(spark, root), tables.news_payloads(spark, root),
        tables.tickers(spark, root), os.path.join(scratch, "csv", "fact"),
        os.path.join(scratch, "csv", "rejects"), lake=os.path.join(scratch, "csv", "lake"))
    assert staged_run.count() == got.count()


def test_staging_keeps_awkward_titles(spark, scratch):
    # Made-up titles that break naive CSV handling.
    titles = ['say "hi", then go', "two\nlines", "back\\slash", "  outer  ", "ünïcödé ✓",
              "", None, "a,b", "cr\r\nlf"]
    rows = [("Alpha", "AAA", "20240102T120000", dt.date(2024, 1, 2), f"u{i}", t, 0.25 * i, 1)
            for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, schemas.ARTICLES)
    path = staging.stage_articles(df, scratch, "2024-01-01", "2024-01-29")
    got = spark_rows(staging.read_staged_articles(spark, path))
    expected = [r[:5] + (r[5] if r[5] != "" else None,) + r[6:] for r in rows]
    assert_rows_equal(schemas.ARTICLE_COLUMNS, got, schemas.ARTICLE_COLUMNS, expected)
