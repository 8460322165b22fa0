"""The direction model learns a planted signal; a backfill covers its year's weeks."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.operators import model
from tickerlens.plans import backfill


def _market(spark, n_days=300, n_stocks=4):
    # Made-up market: the next close rises exactly when today's sentiment is
    # positive.
    facts, prices = [], []
    start = dt.date(2023, 1, 2)
    for s in range(n_stocks):
        stock, value = f"S{s}", 100.0
        for i in range(n_days):
            day = start + dt.timedelta(days=i)
            score = math.sin(i * 1.7 + s)
            facts.append((day, stock, "Name", value, "t", f"u{s}-{i}", "x", score, 1))
            prices.append(("Name", stock, day, value, "stocks_df.csv"))
            value = value * (1.01 if score > 0 else 0.99)
    return (spark.createDataFrame(facts, schemas.FACT),
            spark.createDataFrame(prices, schemas.PRICE_ROWS))


def test_direction_model_beats_chance_on_held_out_days(spark):
    fact, prices = _market(spark)
    scored = model.next_day_direction_model(fact, prices)
    stats = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("acc"),
                       F.min("Day").alias("first")).collect()[0]
    assert stats.n > 100
    assert stats.acc > 0.9
    # Held-out rows all come after every training row.
    train_days = model.direction_features(fact, prices).where(F.col("Day") < stats.first)
    assert train_days.count() > 3 * stats.n


def test_year_weeks():
    weeks = backfill.year_weeks(2024)
    assert weeks[0] == dt.date(2024, 1, 1) and weeks[-1] == dt.date(2024, 12, 30)
    assert len(weeks) == 53 and all(w.weekday() == 0 for w in weeks)
