"""Loads over small made-up responses: every recorded run, an interrupted backfill,
a period chosen on the command line, and scores weighted by relevance."""

import datetime as dt
import json
import os

import pytest

from tests.helpers import assert_rows_equal, data_root, duck_rows, spark_rows
from tickerlens import __main__ as command_line
from tickerlens import schemas
from tickerlens.operators import signals
from tickerlens.plans import backfill, run_period, transform
from tickerlens.sources import ledger, tables, warehouse

MONDAY = dt.date(2024, 1, 8)
FACT = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schemas.FACT)


def day(n):
    return dt.date(2024, 1, n)


def item(n, url, score, *own):
    return {"time_published": f"202401{n:02d}T120000", "url": url, "title": url,
            "overall_sentiment_score": score,
            "ticker_sentiment": [{"ticker": t, "relevance_score": w, "ticker_sentiment_score": s}
                                 for t, w, s in own]}


def price_table(spark, series):
    rows = [(i, symbol, dt.datetime(2024, 2, 1), json.dumps({schemas.SERIES_KEY: {
        str(day(n)): {schemas.ADJUSTED_CLOSE_KEY: str(v)} for n, v in days.items()}}))
        for i, (symbol, days) in enumerate(series.items())]
    rows.append((99, "ODD", dt.datetime(2024, 2, 1), '{"Note": "quota"}'))
    return spark.createDataFrame(
        rows, "payload_id bigint, symbol string, requested_at timestamp, body string")


def news_table(spark, feeds):
    """Feeds as (run, symbol, week start, feed or None), requested in that order."""
    rows = [(i, run, symbol, week, dt.datetime(2024, 2, 1, i),
             json.dumps({"feed": feed} if feed is not None else {"Note": "quota"}))
            for i, (run, symbol, week, feed) in enumerate(feeds)]
    return spark.createDataFrame(rows, "payload_id bigint, run_id bigint, symbol string, "
                                       "week_start date, requested_at timestamp, body string")


@pytest.fixture()
def symbols(spark):
    return spark.createDataFrame([("AAA", "Alpha"), ("BBB", "Beta")],
                                 "symbol string, company string")


def placeholder(n, stock, name, value):
    return (day(n), stock, name, value, None, None, None, 0.0, 0)


def article(n, stock, name, value, url, score):
    return (day(n), stock, name, value, f"202401{n:02d}T120000", url, url, score, 1)


def test_each_run_loads_its_own_period_symbols_and_batches(spark, scratch, symbols):
    runs = spark.createDataFrame(
        [(1, "2024-01-08", "2024-01-10", ["AAA", "AAA", "ZZZ"]),
         (2, "2024-01-09", "2024-01-11", ["AAA", "BBB"]),
         (3, "2024-01-9", "2024-01-11", ["AAA"]),
         (4, "2024-03-04", "2024-03-11", ["AAA"])],
        "run_id bigint, from_date string, to_date string, symbols array<string>")
    prices = price_table(spark, {"AAA": {8: 1.0, 9: 2.0, 10: 3.0}, "BBB": {10: 0.0, 9: 5.0}})
    news = news_table(spark, [
        (1, "AAA", MONDAY, [item(8, "old", 0.5)]),
        (1, "AAA", MONDAY, [item(8, "new", 0.5), item(8, "new", 0.5), item(10, "late", 0.5), "x"]),
        (1, "AAA", MONDAY, None),
        (2, "AAA", day(9), [item(9, "second", "0.25")]),
        (2, "AAA", MONDAY, [item(9, "not a week of this run", 0.5)]),
    ])
    target, rejects = os.path.join(scratch, "fact"), os.path.join(scratch, "rejects")
    before = placeholder(5, "AAA", "Alpha", 9.0)
    warehouse.append_fact(spark.createDataFrame([before], schemas.FACT), target, partitions=())
    got = run_period.load_runs(runs, symbols, prices, news, target, rejects)
    first = [article(8, "AAA", "Alpha", 1.0, "new", 0.5)] * 2 + [placeholder(9, "AAA", "Alpha", 2.0)]
    second = [article(9, "AAA", "Alpha", 2.0, "second", 0.25), placeholder(10, "AAA", "Alpha", 3.0),
              placeholder(9, "BBB", "Beta", 5.0)]
    assert_rows_equal(got.columns, spark_rows(got), ["run_id", *schemas.FACT_COLUMNS],
                      [(1, *r) for r in first] + [(2, *r) for r in second])
    table = warehouse.read_fact(spark, target)
    assert_rows_equal(table.columns, spark_rows(table), schemas.FACT_COLUMNS,
                      [before] + first + second)
    reasons = spark.read.parquet(os.path.join(rejects, "news_rejects"))
    assert sorted(r.reason for r in reasons.collect()) == ["bad_item", "missing_feed"]
    reasons = spark.read.parquet(os.path.join(rejects, "price_rejects"))
    assert [(r.symbol, r.reason) for r in reasons.collect()] == [("ODD", "missing_series")]


def test_interrupted_backfill_gets_only_its_missing_days(spark, scratch, symbols):
    prices = price_table(spark, {"AAA": {8: 1.0, 9: 2.0, 10: 3.0, 16: 4.0}, "BBB": {8: 5.0}})
    news = news_table(spark, [(1, "AAA", MONDAY, [item(8, "known", 0.5), item(9, "a", 0.5)]),
                              (1, "AAA", day(15), None), (1, "BBB", MONDAY, [])])
    target = os.path.join(scratch, "fact")
    # A partly loaded week, its one day stored under an outdated name.
    warehouse.append_fact(spark.createDataFrame(
        [article(8, "AAA", "Alpha Old", 1.0, "known", 0.5)], schemas.FACT), target)
    got = backfill.complete_warehouse(spark, prices, news, symbols, target)
    assert_rows_equal(got.columns, spark_rows(got), schemas.FACT_COLUMNS, [
        article(9, "AAA", "Alpha", 2.0, "a", 0.5), placeholder(10, "AAA", "Alpha", 3.0),
        placeholder(8, "BBB", "Beta", 5.0)])
    assert backfill.complete_warehouse(spark, prices, news, symbols, target).count() == 0
    assert warehouse.read_fact(spark, target).count() == 4


def test_backfill_year_loads_what_landed_and_paces_the_rest(spark, scratch, symbols):
    prices = price_table(spark, {"AAA": {8: 1.0, 9: 2.0}})
    news = news_table(spark, [(1, "AAA", MONDAY, [item(9, "a", 0.5)]), (1, "BBB", MONDAY, None)])
    target = os.path.join(scratch, "fact")
    warehouse.append_fact(spark.createDataFrame([placeholder(8, "AAA", "Alpha", 1.0)],
                                                schemas.FACT), target)
    for loaded in ([("AAA", MONDAY)], []):
        rows = backfill.backfill_year(spark, symbols, prices, news, target, 2024,
                                      per_minute=5, per_day=20, buckets=4).collect()
        assert [(r.symbol, r.week_start) for r in rows if r.action == "load"] == loaded
        fetches = [r for r in rows if r.action != "load"]
        # Neither series reaches the year's end; one of 2 x 53 weeks has landed.
        assert sorted(r.symbol for r in fetches if r.week_start is None) == ["AAA", "BBB"]
        weeks = {(r.symbol, r.week_start) for r in fetches if r.week_start is not None}
        assert len(weeks) == 2 * 53 - 1 and ("AAA", MONDAY) not in weeks
        assert sorted(r.seq for r in fetches) == list(range(len(fetches)))
        assert all(r.quota_day == r.seq // 20 and r.quota_minute == r.seq % 20 // 5
                   for r in fetches)


def test_command_line_loads_a_chosen_period(spark, scratch):
    root, target = data_root("sf0.001"), os.path.join(scratch, "fact")
    old = tables.fact_history(spark, root)
    warehouse.append_fact(old, target)
    _, files = duck_rows(root, "SELECT DISTINCT source_file FROM price_rows "
                               "WHERE source_file NOT LIKE '%2024-01-01_2024-01-29%' ORDER BY 1")
    from_date, to_date = files[0][0].removesuffix(".csv").split("_")[-2:]
    out = os.path.join(scratch, "out")
    command_line.main(["transform.load_staged_period_job", root, out, "--from-date", from_date,
                       "--to-date", to_date, "--target", target])
    added = spark.read.parquet(out)
    assert added.count() > 0
    table = warehouse.read_fact(spark, target)
    assert_rows_equal(table.columns, spark_rows(table), schemas.FACT_COLUMNS,
                      spark_rows(old.select(*schemas.FACT_COLUMNS)) + spark_rows(added))
    with pytest.raises(SystemExit):
        command_line.main(["reports.daily_trend_job", root, out, "--target", target])


def test_scores_weighted_by_relevance(spark):
    news = news_table(spark, [(1, "AAA", MONDAY, [
        item(8, "a", 0.2, ("AAA", "0.75", "0.4"), ("BBB", 1, 1)),
        item(8, "b", None, ("AAA", 0.25, -0.4), ("AAA", 0, 1), ("AAA", "NaN", 1), ("AAA", 1, None)),
        item(9, "c", 0.3, ("aaa", 1, 1))])])
    prices = spark.createDataFrame(
        [("Alpha", "AAA", day(8), 10.0, "f"), ("Alpha", "AAA", day(9), 11.0, "f")],
        schemas.PRICE_ROWS)
    got = signals.relevance_weighted_sentiment(news, prices)
    assert_rows_equal(got.columns, spark_rows(got), [
        "Stock", "Day", "n_articles", "avg_sentiment", "weighted_sentiment", "next_return"], [
        ("AAA", day(8), 2, 0.1, 0.2, 0.1), ("AAA", day(9), 1, 0.3, None, None)])
    days = spark.createDataFrame([("AAA", day(n), 1, x, -x, y) for n, x, y in
                                  [(1, 0.1, 0.2), (2, 0.2, 0.4), (3, 0.3, 0.6), (4, 0.9, None)]],
                                 got.schema)
    row = signals.measure_correlations(days).first()
    assert row.n_pairs == 3
    assert row.r_avg == pytest.approx(1) and row.r_weighted == pytest.approx(-1)


@pytest.mark.parametrize("partitions", [(), ("Day",), ("Stock", "Day")])
def test_default_loads_keep_the_layout_and_rows_of_a_warehouse(spark, scratch, partitions):
    root, target = data_root("sf0.001"), os.path.join(scratch, "fact")
    old = tables.fact_history(spark, root)
    warehouse.append_fact(old, target, partitions=partitions)
    added = transform.load_staged_period_job(spark, root, target=target).count()
    added += run_period.run_period_job(spark, root, target=target).count()
    command_line.main(["run_period.load_runs_job", root, os.path.join(scratch, "out"), "--target", target])
    added += spark.read.parquet(os.path.join(scratch, "out")).count()
    assert added > 0 and warehouse.layout(spark, target) == partitions
    assert warehouse.read_fact(spark, target).count() == old.count() + added


def test_a_warehouse_never_mixes_layouts(spark, scratch):
    row = spark.createDataFrame([placeholder(5, "AAA", "Alpha", 9.0)], schemas.FACT)
    flat, by_day = os.path.join(scratch, "flat"), os.path.join(scratch, "by_day")
    warehouse.append_fact(row, flat, partitions=())
    warehouse.append_fact(row, by_day)
    assert warehouse.layout(spark, by_day) == ("Day",)
    for target, partitions in ((flat, ("Day",)), (by_day, ())):
        with pytest.raises(ValueError):
            warehouse.append_fact(row, target, partitions=partitions)
    with pytest.raises(ValueError):
        warehouse.replace_period(spark, row, flat, "2024-01-01", "2024-01-08")
    row.drop("Day").write.parquet(os.path.join(flat, "Day=2024-01-05"))
    with pytest.raises(ValueError):
        warehouse.append_fact(row, flat)


def test_repeated_and_broken_loads_stand_once(spark, scratch, symbols):
    runs = spark.createDataFrame(
        [(1, "2024-01-08", "2024-01-10", ["AAA"], "FAILED"), (2, "2024-01-09", "2024-01-11", ["AAA"], "COMPLETED"),
         (3, "2024-03-04", "2024-03-11", ["AAA"], "RUNNING"), (4, "junk", "2024-03-11", ["AAA"], "FAILED")],
        "run_id bigint, from_date string, to_date string, symbols array<string>, state string")
    prices = price_table(spark, {"AAA": {8: 1.0, 9: 2.0, 10: 3.0}})
    news = news_table(spark, [(1, "AAA", MONDAY, [item(8, "a", 0.5), item(8, "a", 0.5)])])
    root, target = os.path.join(scratch, "ledger"), os.path.join(scratch, "fact")
    old = placeholder(5, "AAA", "Alpha", 9.0)
    warehouse.append_fact(spark.createDataFrame([old, old], schemas.FACT), target)
    summary = [(1, 3, 2, day(8), day(9)), (2, 2, 0, day(9), day(10)), (3, 0, 0, None, None)]
    first = [article(8, "AAA", "Alpha", 1.0, "a", 0.5)] * 2 + [placeholder(9, "AAA", "Alpha", 2.0)]
    second = [placeholder(9, "AAA", "Alpha", 2.0), placeholder(10, "AAA", "Alpha", 3.0)]

    def check(rows):
        table = ledger.warehouse_rows(spark, target, root)
        assert_rows_equal(table.columns, spark_rows(table), schemas.FACT_COLUMNS, [old, old] + rows)

    for _ in range(2):
        found = run_period.load_ledger(runs, symbols, prices, news, root)
        assert sorted(map(tuple, found.collect())) == summary
        check(first + second)
    # An attempt that stops before it enters the ledger is never seen.
    other = spark.createDataFrame([(1, *placeholder(20, "AAA", "Alpha", 5.0))], f"run_id bigint, {FACT}")
    ledger.write_attempt(other, root)
    check(first + second)
    ledger.load(other, runs.where("run_id = 1"), root)
    check([placeholder(20, "AAA", "Alpha", 5.0)] + second)
    ledger.load(other.limit(0), runs.where("run_id = 1"), root)
    check(second)
