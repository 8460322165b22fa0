"""Joins stay exact when adaptive execution splits a hot key.

Made-up rows: one symbol-day holds a third of all articles. Broadcasts are
turned off and the skew thresholds lowered, so the sort-merge joins run with
the hot partition split across tasks."""

import datetime as dt
from collections import Counter

import pytest

from tests.helpers import assert_rows_equal, spark_rows
from tickerlens import schemas
from tickerlens.operators import fact as fact_ops

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def skewed(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _rows():
    start = dt.date(2024, 1, 1)
    prices, articles = [], []
    for s in range(20):
        for d in range(10):
            day = start + dt.timedelta(days=d)
            value = 0.0 if (s, d) == (3, 3) else 10.0 + s + d
            prices.append((f"N{s}", f"S{s}", day, value))
            for a in range(3 if d % 4 else 0):
                articles.append((f"N{s}", f"S{s}", f"T{a}", day, f"u{s}-{d}-{a}", "t",
                                 0.1 * a, 1))
    hot_day = start + dt.timedelta(days=5)
    prices.append(("N0", "S0", hot_day, 99.0))          # a repeated price row
    for i in range(len(articles) // 2):
        articles.append(("N0", "S0", f"H{i}", hot_day, f"hot-{i}", "t", None, 1))
    articles.append(("N0", "S0", "W", start + dt.timedelta(days=40), "lost", "t", 0.5, 1))
    return prices, articles


def _expected_fact(prices, articles):
    by_key = {}
    for a in articles:
        by_key.setdefault((a[3], a[1], a[0]), []).append(a)
    out = []
    for name, stock, day, value in prices:
        if not value > 0:
            continue
        matches = by_key.get((day, stock, name), [])
        if not matches:
            out.append((day, stock, name, value, None, None, None, 0.0, 0))
        for a in matches:
            out.append((day, stock, name, value, a[2], a[4], a[5],
                        0.0 if a[6] is None else a[6], a[7]))
    return out


def test_build_fact_exact_under_skew_split(skewed):
    prices, articles = _rows()
    p = skewed.createDataFrame(prices, schemas.PRICES)
    a = skewed.createDataFrame(articles, schemas.ARTICLES)
    df = fact_ops.build_fact(p, a)
    got = spark_rows(df)
    expected = _expected_fact(prices, articles)
    assert_rows_equal(df.columns, got, schemas.FACT_COLUMNS, expected, tol=1e-6)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "skew=true" in plan
    assert Counter(r[5] for r in got if r[5] and r[5].startswith("hot-")).most_common(1)[0][1] == 2


def test_full_join_exact_under_skew_split(skewed):
    prices, articles = _rows()
    p = skewed.createDataFrame(prices, schemas.PRICES)
    a = skewed.createDataFrame(articles, schemas.ARTICLES)
    got = spark_rows(fact_ops.join_prices_articles(p, a))
    price_keys = {(d, s, n) for n, s, d, _ in prices}
    art_keys = {(r[3], r[1], r[0]) for r in articles}
    expected = []
    for name, stock, day, value in prices:
        matches = [r for r in articles if (r[3], r[1], r[0]) == (day, stock, name)]
        if not matches:
            expected.append((day, stock, name, value, None, None, None, None, None))
        for r in matches:
            expected.append((day, stock, name, value, r[2], r[4], r[5], r[6], r[7]))
    for r in articles:
        if (r[3], r[1], r[0]) not in price_keys:
            expected.append((r[3], r[1], r[0], None, r[2], r[4], r[5], r[6], r[7]))
    assert art_keys - price_keys
    assert_rows_equal(schemas.FACT_COLUMNS, got, schemas.FACT_COLUMNS, expected)
