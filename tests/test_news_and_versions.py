"""Price versions, tone, attention, headlines and the archive index against plain-Python
versions, exhaustive search or a dense solution, over the shipped tables and made-up rows."""

import datetime as dt
import itertools
import os
from collections import defaultdict
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, data_root, duck_rows, spark_rows
from tickerlens import schemas
from tickerlens.operators import archive_index, attention, ingest, staged, tone, \
    versions, warehouse
from tickerlens.sources import tables

CORPUS = "article_id bigint, url string, time_published string, tickers array<string>, " \
         "overall_sentiment_score float, title string, topics array<string>"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_versions_give_the_prices_known_at_any_moment(spark, name):
    payloads = tables.price_payloads(spark, data_root(name))
    # Each response again a week later, every other day's close revised or its day missing.
    later = payloads.select(
        (F.col("payload_id") + 10_000).alias("payload_id"), "symbol",
        (F.col("requested_at") + F.expr("INTERVAL 7 DAYS")).alias("requested_at"),
        F.regexp_replace("body", r'(-\d[13579]":[^}]*"5. adjusted close": ")\d', r"$1\9").alias("body"))
    payloads = payloads.select(*later.columns).unionByName(later)
    found = versions.price_versions(payloads).cache()
    assert found.where("valid_to <= valid_from").isEmpty()
    assert found.where("valid_to IS NOT NULL").count() > 100
    names = payloads.select("symbol", F.lit("").alias("company")).distinct()
    moments = sorted(row[0] for row in payloads.select("requested_at").distinct().collect())
    for moment in (moments[0], moments[len(moments) // 2], moments[-1]):
        known = versions.prices_known_at(found, moment)
        latest = ingest.latest_prices(payloads.where(F.col("requested_at") <= F.lit(moment)), names,
                                      "1900-01-01", "2100-01-01").select(*known.columns)
        assert_rows_equal(known.columns, spark_rows(known), latest.columns, spark_rows(latest))


def test_intervals_cover_the_true_correlation():
    random, covered = np.random.default_rng(1), []
    weeks = np.repeat(np.arange(60), 5)
    for trial in range(200):
        # Days of one week move together, so they tell less than their number suggests.
        x = np.repeat(random.normal(size=60), 5) + random.normal(size=300)
        y = 0.5 * x + np.repeat(random.normal(size=60), 5) + random.normal(size=300)
        _, low, high = tone.interval(x, y, weeks, trial, 400)
        covered.append(low <= 1 / np.sqrt(5) <= high)
    assert 0.88 <= np.mean(covered) <= 0.99


def test_intervals_of_odd_stocks(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    rows = [(day(n), stock, "", value, None, None, None, score, 1) for stock, n, value, score in [
        ("one week", 0, 1.0, 0.1), ("one week", 1, 2.0, 0.3), ("one week", 2, 3.0, 0.2),
        ("flat", 0, 5.0, 0.1), ("flat", 9, 5.0, 0.3), ("one day", 0, 1.0, 0.1),
        *(("long", n, 1.0 + n, (n * 7 % 5) / 10) for n in range(40))]]
    fact = spark.createDataFrame(rows, schemas.FACT)
    found = {row.Stock: row for row in tone.correlation_intervals(fact).collect()}
    assert found["one week"].r == pytest.approx(0.5) and found["one week"].low is None
    assert found["flat"].r is None and found["flat"].high is None and found["flat"].n_weeks == 2
    assert found["one day"].r is None and found["one day"].n_days == 1
    assert found["long"].low < found["long"].r < found["long"].high
    again = tone.correlation_intervals(fact.where("Stock = 'long'").orderBy(F.desc("Day")).repartition(3))
    assert again.first() == found["long"]


def _cheapest_split(scores, shortest):
    """All splits, by cost, then number of stretches, then earlier starts."""
    n = len(scores)
    price = np.log(n) * np.mean(np.diff(scores) ** 2)
    cost = lambda part: ((part - part.mean()) ** 2).sum() + price
    splits = [[0, *cuts] for k in range(n // shortest)
              for cuts in itertools.combinations(range(shortest, n - shortest + 1), k)
              if all(b - a >= shortest for a, b in zip((0, *cuts), (*cuts, n)))]
    return min(splits, key=lambda starts: (
        round(sum(cost(scores[a:b]) for a, b in zip(starts, [*starts[1:], n])), 10), len(starts), starts))


def test_stretches_are_the_cheapest_split():
    random = np.random.default_rng(2)
    for _ in range(60):
        scores = random.choice([0.0, 0.1, 0.2], random.integers(10, 19))
        scores[random.integers(0, len(scores)):] += random.choice([0, 0.3, 0.6])
        assert tone.stretches(scores) == _cheapest_split(scores, 5), scores
        assert tone.stretches(scores + 7) == tone.stretches(scores)
    assert tone.stretches(np.full(50, 0.3)) == [0]


def test_planted_shifts_are_found(spark):
    random = np.random.default_rng(3)
    score = lambda n: float((0.1 if n < 70 else 0.4 if n < 130 else -0.1) + random.normal(0, 0.05))
    first = dt.date(2024, 1, 1)
    fact = spark.createDataFrame([(first + dt.timedelta(days=n), "AAA", "", 1.0, None, None, None,
                                   score(n), 1) for n in range(200)], schemas.FACT)
    found = tone.tone_shifts(fact).orderBy("from_day").collect()
    assert [(row.from_day - first).days for row in found] == [0, 70, 130]
    assert [row.n_days for row in found] == [70, 60, 70] and found[0].change is None
    assert found[1].change == pytest.approx(0.3, abs=0.03)


def test_comention_rank_solves_the_link_equations(spark):
    random = np.random.default_rng(4)
    names = [f"S{i}" for i in range(12)]
    articles = [(i, f"u{i % 50}", None, random.choice(names[:9], 3).tolist() + ["OTHER", None], None,
                 None, None) for i in range(80)] + [(100, "u", None, None, None, None, None)]
    symbols = spark.createDataFrame([(name,) for name in names], "symbol string")
    corpus = spark.createDataFrame(articles, CORPUS)
    links = np.zeros((12, 12))
    for a, b in itertools.permutations(range(12), 2):
        links[a, b] = len({url for _, url, _, named, *_ in articles
                           if named and names[a] in named and names[b] in named})
    total = links.sum(axis=0)
    follow = np.where(total > 0, links / np.where(total > 0, total, 1), 1 / 12)
    expected = np.linalg.solve(np.eye(12) - 0.85 * follow, np.full(12, 0.15 / 12))
    found = {row.Stock: row for row in attention.comention_rank(corpus, symbols).collect()}
    assert [found[name]["rank"] for name in names] == pytest.approx(expected.tolist(), rel=1e-6)
    assert [found[name].n_links for name in names] == (links > 0).sum(axis=0).tolist()
    alone = attention.comention_rank(corpus.limit(0), symbols).collect()
    assert [row["rank"] for row in alone] == pytest.approx([1 / 12] * 12)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_bursts_equal_plain_grouping(spark, name):
    root = data_root(name)
    _, rows = duck_rows(root, """
        SELECT DISTINCT s.Stock, c.article_id, c.time_published, c.url, c.overall_sentiment_score
        FROM (SELECT article_id, unnest(tickers) AS Stock FROM news_corpus) s
        JOIN news_corpus c USING (article_id) WHERE s.Stock IN (SELECT symbol FROM tickers)""")
    gap, articles = 6 * 3600, defaultdict(list)
    for stock, _, time, url, score in rows:
        for form in ("%Y%m%dT%H%M%S", "%Y%m%dT%H%M"):
            try:
                if len(time or "") == (15 if form.endswith("S") else 13):
                    articles[stock].append((dt.datetime.strptime(time, form), url, score))
            except ValueError:
                pass
    expected = []
    for stock, own in articles.items():
        own.sort(key=lambda article: article[0])
        burst = [own[0]]
        for article in [*own[1:], (dt.datetime.max, None, None)]:
            if (article[0] - burst[-1][0]).total_seconds() <= gap:
                burst.append(article)
                continue
            scores = [s for _, _, s in burst if s is not None and s == s]
            if len(burst) > 1:
                expected.append((stock, burst[0][0], burst[-1][0], len(burst), len({u for _, u, _ in burst}),
                                 sum(scores) / len(scores) if scores else None))
            burst = [article]
    found = attention.news_bursts(tables.news_corpus(spark, root), tables.tickers(spark, root), gap)
    utc = found.select("Stock", *(F.unix_seconds(name).alias(name) for name in ("started_at", "ended_at")),
                       "n_articles", "n_urls", "avg_score")
    second = lambda time: int(time.replace(tzinfo=dt.timezone.utc).timestamp())
    assert len(expected) > 20
    assert_rows_equal(utc.columns, spark_rows(utc), utc.columns, [
        (stock, second(start), second(end), *rest) for stock, start, end, *rest in expected])


def test_index_built_in_instalments(spark, scratch):
    root = data_root("sf0.01")
    corpus, symbols = tables.news_corpus(spark, root), tables.tickers(spark, root)
    index = os.path.join(scratch, "index")
    for part in ("article_id % 3 = 1", "article_id % 3 <> 1", "article_id % 2 = 0"):
        archive_index.add_articles(corpus.where(part), symbols, index)
    found = archive_index.monthly_counts(spark, index)
    assert_rows_equal(found.columns, spark_rows(found), *duck_rows(root, archive_index.MONTHLY_COUNTS_SQL))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_news_until_close_equals_plain_search(spark, name):
    root = data_root(name)
    _, days = duck_rows(root, f'SELECT Stock, "Day", prev_day, ret FROM ({staged.DAILY_RETURNS_SQL}) '
                              'WHERE prev_day IS NOT NULL')
    _, rows = duck_rows(root, 'SELECT Stock, "Day", "Time", Sentiment FROM article_rows')
    articles = defaultdict(list)
    for stock, day, time, score in rows:
        for form, size in (("%Y%m%dT%H%M%S", 15), ("%Y%m%dT%H%M", 13)):
            if time and len(time) == size:
                articles[stock].append((dt.datetime.strptime(time, form).replace(tzinfo=dt.timezone.utc),
                                        day, 0 if score is None or score != score else score))
    close = lambda day: dt.datetime(day.year, day.month, day.day, 16, tzinfo=ZoneInfo("America/New_York"))
    expected = []
    for stock, day, before, ret in days:
        own = [(dated, score) for at, dated, score in articles[stock] if close(before) < at <= close(day)]
        expected.append((stock, day, ret, len(own), sum(dated != day for dated, _ in own),
                         sum(score for _, score in own) / len(own) if own else None))
    found = staged.news_until_close_job(spark, root)
    assert sum(row[4] for row in expected) > 20
    assert_rows_equal(found.columns, spark_rows(found), found.columns, expected)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_mended_warehouse(spark, name):
    root = data_root(name)
    fact, payloads = tables.fact_history(spark, root), tables.price_payloads(spark, root)
    symbols = tables.tickers(spark, root)
    found = warehouse.mend_warehouse_job(spark, root)
    rows = spark_rows(found)
    _, old = duck_rows(root, "SELECT * FROM fact_history")
    latest = {(row.Stock, row.Day): row.Value for row in ingest.latest_prices(
        payloads, symbols, "1900-01-01", "2100-01-01").collect()}
    _, company = duck_rows(root, "SELECT symbol, company FROM tickers")
    good = lambda value: value is not None and value == value and value > 0
    days, names = defaultdict(list), defaultdict(list)
    for row in old:
        days[row[1], row[0]].append(row)
        names[row[1]].append(row[2])
    expected = []
    for (stock, day), own in days.items():
        values = [latest.get((stock, day))] if good(latest.get((stock, day))) else \
            [row[3] for row in own if good(row[3])]
        if values:
            head = (day, stock, dict(company).get(stock) or min(names[stock]), max(values))
            articles = {(*row[4:7], 0.0 if row[7] != row[7] else row[7]) for row in own if row[8] > 0}
            expected += [(*head, *article, 1) for article in articles] or [
                (*head, None, None, None, 0.0, 0)]
    assert_rows_equal(found.columns, rows, schemas.FACT_COLUMNS, expected)
    again = warehouse.mended_fact(found, payloads, symbols)
    assert_rows_equal(again.columns, spark_rows(again), found.columns, rows)
