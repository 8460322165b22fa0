"""Predict whether a stock's next close rises from its recent daily
sentiment measures.

Features per stock and news day (names pooled): the day's article-weighted
sentiment, its extremes and article count, the two previous news days'
sentiment, the mean over the last five news days, and the day's own return.
The label is whether the next valid trading day's return is positive.

Rows are split by time: the model (standardised features, logistic
regression, fitted with Spark ML across the cluster) learns on days before a
cut-off date and is judged on the days after it, never on a shuffled mix
that would leak the future into training.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.operators.staged import daily_returns
from tickerlens.session import shared_dir
from tickerlens.sources import tables

FEATURES = ["avg_sentiment", "max_sentiment", "min_sentiment", "log_articles",
            "sentiment_lag1", "sentiment_lag2", "sentiment_mean5", "ret_today"]


def direction_features(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Per stock and news day: the features and, where known, the label."""
    daily = (fact.groupBy("Stock", "Day")
             .agg(F.try_divide(F.sum("Sentiment"), F.sum("Record_Count")).alias("avg_sentiment"),
                  F.max(F.when(F.col("Record_Count") > 0, F.col("Sentiment"))).alias(
                      "max_sentiment"),
                  F.min(F.when(F.col("Record_Count") > 0, F.col("Sentiment"))).alias(
                      "min_sentiment"),
                  F.sum("Record_Count").alias("n_articles"))
             .where(F.col("avg_sentiment").isNotNull()))
    by_day = Window.partitionBy("Stock").orderBy("Day")
    last5 = by_day.rowsBetween(-4, Window.currentRow)
    daily = daily.select(
        "Stock", "Day", "avg_sentiment", "max_sentiment", "min_sentiment",
        F.log1p("n_articles").alias("log_articles"),
        F.coalesce(F.lag("avg_sentiment", 1).over(by_day), F.lit(0.0)).alias("sentiment_lag1"),
        F.coalesce(F.lag("avg_sentiment", 2).over(by_day), F.lit(0.0)).alias("sentiment_lag2"),
        F.avg("avg_sentiment").over(last5).alias("sentiment_mean5"))
    returns = daily_returns(prices).select("Stock", "Day", "ret")
    # Interleave news days and return days per stock, newest first: a news
    # day's label is the first return strictly after it, its momentum the
    # return on that same day.
    rows = (daily.withColumn("kind", F.lit(1))
            .unionByName(returns.withColumn("kind", F.lit(0)), allowMissingColumns=True))
    newest_first = (Window.partitionBy("Stock").orderBy(F.desc("Day"), F.desc("kind"))
                    .rowsBetween(Window.unboundedPreceding, -1))
    nxt = F.last(F.when(F.col("kind") == 0, F.struct("ret")), ignorenulls=True).over(newest_first)
    same_day = Window.partitionBy("Stock", "Day")
    today = F.max(F.when(F.col("kind") == 0, F.col("ret"))).over(same_day)
    return (rows.withColumn("next", nxt).withColumn("ret_today", F.coalesce(today, F.lit(0.0)))
            .where(F.col("kind") == 1)
            .select("Stock", "Day", *[F.col(c).cast("double").alias(c) for c in FEATURES],
                    F.when(F.col("next.ret").isNotNull(),
                           (F.col("next.ret") > 0).cast("double")).alias("label")))


def time_cutoff(rows: DataFrame, train_share: float = 0.8) -> dt.date:
    """The day that leaves ``train_share`` of labelled rows before it."""
    epoch = rows.select(F.unix_date("Day").cast("double").alias("d"))
    (q,) = epoch.approxQuantile("d", [train_share], 0.001)
    return dt.date(1970, 1, 1) + dt.timedelta(days=int(q))


def next_day_direction_model(fact: DataFrame, prices: DataFrame, train_share: float = 0.8,
                             reg_param: float = 0.01) -> DataFrame:
    """Fit on days before the cut-off and return held-out predictions: per
    stock and day after it, the label, the predicted probability of a rise
    and the predicted direction."""
    # One row per stock and news day, read by the cut-off, the scaler, the
    # regression and the scoring: checkpointed to the shared folder once
    # rather than rebuilt from the fact table for each of them.
    shared_dir(fact.sparkSession)
    rows = direction_features(fact, prices).where(F.col("label").isNotNull()).checkpoint()
    cutoff = time_cutoff(rows, train_share)
    train = rows.where(F.col("Day") < F.lit(cutoff))
    test = rows.where(F.col("Day") >= F.lit(cutoff))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=100),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        "Stock", "Day", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("p_up"),
        F.col("prediction").cast("int").alias("predicted"))


def next_day_direction_model_job(spark: SparkSession, root: str) -> DataFrame:
    return next_day_direction_model(tables.fact_history(spark, root),
                                    tables.price_rows(spark, root))
