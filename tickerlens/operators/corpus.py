"""Jobs over the unfiltered news archive.

The archive is what the market-data API filters when it answers a request
for one symbol, one topic and one five-day window. These jobs apply the same
filters to the archive itself, so news batches can be re-created, audited and
summarised without calling the API.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.functions.dates import (
    MICROS_PER_HOUR,
    compact_day,
    month_start,
    publish_instant,
    week_monday,
)
from tickerlens.operators.batches import batch_requests
from tickerlens.session import shared_dir
from tickerlens.sources import tables

DEFAULT_TOPIC = "technology"
REQUEST_LIMIT = 200


def mentioned_symbols(corpus: DataFrame, symbols: DataFrame, *keep: str) -> DataFrame:
    """One row per article and distinct mentioned symbol that the symbol
    table knows (exact text: 'nvlt' is not 'NVLT')."""
    pairs = corpus.select("article_id", *keep,
                          F.explode(F.array_distinct("tickers")).alias("Stock"))
    known = symbols.select(F.col("symbol").alias("Stock"))
    return pairs.join(known, "Stock", "left_semi")


def match_tickers(corpus: DataFrame, symbols: DataFrame) -> DataFrame:
    return mentioned_symbols(corpus, symbols).select("article_id", "Stock")


def match_tickers_job(spark: SparkSession, root: str) -> DataFrame:
    return match_tickers(tables.news_corpus(spark, root), tables.tickers(spark, root))


MATCH_TICKERS_SQL = """
SELECT DISTINCT c.article_id, s.Stock
FROM (SELECT article_id, unnest(tickers) AS Stock FROM news_corpus) s
JOIN news_corpus c USING (article_id)
WHERE s.Stock IN (SELECT symbol FROM tickers)
"""


def has_topic(topics: Column | str, topic: str) -> Column:
    """True when a tag equals the topic after trimming outer spaces and
    ignoring case; a NULL list never matches."""
    t = F.col(topics) if isinstance(topics, str) else topics
    wanted = topic.strip().lower()
    return F.coalesce(F.exists(t, lambda tag: F.lower(F.trim(tag)) == F.lit(wanted)),
                      F.lit(False))


def filter_topic(corpus: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return corpus.where(has_topic("topics", topic)).select("article_id")


def filter_topic_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_topic(tables.news_corpus(spark, root))


FILTER_TOPIC_SQL = """
SELECT article_id FROM news_corpus
WHERE list_bool_or(list_transform(topics, lambda t: lower(trim(t)) = 'technology'))
"""


def corpus_publish_day(corpus: DataFrame) -> DataFrame:
    """Each article's publish day from its compact publish time, with no
    time-zone shift; NULL when the time holds no valid date."""
    return corpus.select("article_id", compact_day("time_published").alias("Day"))


def corpus_publish_day_job(spark: SparkSession, root: str) -> DataFrame:
    return corpus_publish_day(tables.news_corpus(spark, root))


_COMPACT_DAY_SQL = ("CASE WHEN regexp_matches(time_published, '^[0-9]{8}') "
                    "THEN CAST(try_strptime(left(time_published, 8), '%Y%m%d') AS DATE) END")

CORPUS_PUBLISH_DAY_SQL = f"SELECT article_id, {_COMPACT_DAY_SQL} AS \"Day\" FROM news_corpus"


def select_batch_articles(corpus: DataFrame, runs: DataFrame, symbols: DataFrame,
                          topic: str = DEFAULT_TOPIC, *extra: str) -> DataFrame:
    """Re-create each run's news batches from the archive: articles on the
    topic that mention a run symbol and were published in the five days from
    a run week's start. An article can fall in several batches.

    The five-day window is a range condition; expanding every batch into its
    five days turns it into an equi-join on (symbol, day), which adaptive
    execution can split when one symbol-day is hot.
    """
    batch_days = batch_requests(runs, symbols).select(
        "run_id", F.col("symbol").alias("Stock"), "week_start",
        F.explode(F.sequence("week_start", F.date_add("week_start", 4))).alias("Day"))
    articles = (corpus.where(has_topic("topics", topic))
                .select("article_id", *extra, compact_day("time_published").alias("Day"),
                        F.explode(F.array_distinct("tickers")).alias("Stock"))
                .where(F.col("Day").isNotNull()))
    return (batch_days.join(articles, ["Stock", "Day"])
            .select("run_id", F.col("Stock").alias("symbol"), "week_start", "article_id", *extra))


def select_batch_articles_job(spark: SparkSession, root: str) -> DataFrame:
    return select_batch_articles(tables.news_corpus(spark, root), tables.flow_runs(spark, root),
                                 tables.tickers(spark, root))


def cap_batches(corpus: DataFrame, runs: DataFrame, symbols: DataFrame,
                limit: int | None = REQUEST_LIMIT, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The request limit: the newest ``limit`` articles of each run batch
    (latest publish time first, then smaller url, then smaller id); with
    ``limit`` None every article of the batch is kept. The rank filter is
    applied per partition before the shuffle, so a full batch of a busy
    symbol never moves more than ``limit`` rows per task."""
    rows = select_batch_articles(corpus, runs, symbols, topic, "time_published", "url")
    if limit is None:
        return rows.select("run_id", "symbol", "week_start", "article_id", "time_published")
    w = (Window.partitionBy("run_id", "symbol", "week_start")
         .orderBy(F.desc("time_published"), F.asc("url"), F.asc("article_id")))
    return (rows.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= limit)
            .select("run_id", "symbol", "week_start", "article_id", "time_published"))


def cap_batches_job(spark: SparkSession, root: str) -> DataFrame:
    return cap_batches(tables.news_corpus(spark, root), tables.flow_runs(spark, root),
                       tables.tickers(spark, root))


def source_breakdown(corpus: DataFrame) -> DataFrame:
    """Per outlet domain and publish month: articles, distinct urls and the
    mean score. Articles without a publish day are left out."""
    dated = corpus.withColumn("Day", compact_day("time_published")).where(
        F.col("Day").isNotNull())
    return dated.groupBy("source_domain", month_start("Day").alias("month")).agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count_distinct("url").alias("n_urls"),
        F.avg("overall_sentiment_score").alias("avg_score"))


def source_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return source_breakdown(tables.news_corpus(spark, root))


SOURCE_BREAKDOWN_SQL = f"""
WITH d AS (SELECT *, {_COMPACT_DAY_SQL} AS "Day" FROM news_corpus)
SELECT source_domain, CAST(date_trunc('month', "Day") AS DATE) AS month,
       count(*) AS n_articles, count(DISTINCT url) AS n_urls,
       avg(overall_sentiment_score) AS avg_score
FROM d WHERE "Day" IS NOT NULL
GROUP BY 1, 2
"""


def topic_sentiment(corpus: DataFrame) -> DataFrame:
    """Per normalised topic and publish week (Monday start): articles that
    carry the topic and their mean score. A tag repeated in one article
    counts once."""
    tags = F.array_distinct(F.filter(F.transform("topics", lambda t: F.lower(F.trim(t))),
                                     lambda t: t.isNotNull()))
    dated = corpus.withColumn("Day", compact_day("time_published")).where(
        F.col("Day").isNotNull() & F.col("topics").isNotNull())
    return (dated.select(F.explode(tags).alias("topic"), week_monday("Day").alias("week"),
                         "overall_sentiment_score")
            .groupBy("topic", "week")
            .agg(F.count(F.lit(1)).alias("n_articles"),
                 F.avg("overall_sentiment_score").alias("avg_score")))


def topic_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return topic_sentiment(tables.news_corpus(spark, root))


TOPIC_SENTIMENT_SQL = f"""
WITH d AS (SELECT article_id, overall_sentiment_score, topics, {_COMPACT_DAY_SQL} AS "Day"
           FROM news_corpus WHERE topics IS NOT NULL),
t AS (SELECT DISTINCT article_id, overall_sentiment_score, "Day",
             lower(trim(unnest(topics))) AS topic FROM d WHERE "Day" IS NOT NULL)
SELECT topic, CAST(date_trunc('week', "Day") AS DATE) AS week, count(*) AS n_articles,
       avg(overall_sentiment_score) AS avg_score
FROM t WHERE topic IS NOT NULL
GROUP BY 1, 2
"""


def expected_label(score: Column | str) -> Column:
    """Sentiment label for a score under the published thresholds:
    x <= -0.35 Bearish; -0.35 < x <= -0.15 Somewhat-Bearish;
    -0.15 < x < 0.15 Neutral; 0.15 <= x < 0.35 Somewhat-Bullish;
    x >= 0.35 Bullish."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s <= -0.35, F.lit("Bearish"))
            .when(s <= -0.15, F.lit("Somewhat-Bearish"))
            .when(s < 0.15, F.lit("Neutral"))
            .when(s < 0.35, F.lit("Somewhat-Bullish"))
            .otherwise(F.lit("Bullish")))


def sentiment_label_check(corpus: DataFrame) -> DataFrame:
    """Articles whose stored label disagrees with their score, including
    those where exactly one of score and label is missing."""
    checked = corpus.select("article_id", "overall_sentiment_score", "overall_sentiment_label",
                            expected_label("overall_sentiment_score").alias("expected_label"))
    return checked.where(~F.col("overall_sentiment_label").eqNullSafe(F.col("expected_label")))


def sentiment_label_check_job(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_label_check(tables.news_corpus(spark, root))


SENTIMENT_LABEL_CHECK_SQL = """
WITH e AS (
  SELECT article_id, overall_sentiment_score, overall_sentiment_label,
         CASE WHEN overall_sentiment_score IS NULL THEN NULL
              WHEN CAST(overall_sentiment_score AS DOUBLE) <= -0.35 THEN 'Bearish'
              WHEN CAST(overall_sentiment_score AS DOUBLE) <= -0.15 THEN 'Somewhat-Bearish'
              WHEN CAST(overall_sentiment_score AS DOUBLE) < 0.15 THEN 'Neutral'
              WHEN CAST(overall_sentiment_score AS DOUBLE) < 0.35 THEN 'Somewhat-Bullish'
              ELSE 'Bullish' END AS expected_label
  FROM news_corpus)
SELECT * FROM e WHERE overall_sentiment_label IS DISTINCT FROM expected_label
"""


def arrival_delay_micros(corpus: DataFrame) -> Column:
    return F.unix_micros("ingested_at") - F.unix_micros(publish_instant("time_published"))


def late_article_audit(corpus: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Articles that arrived more than ``max_delay_hours`` after publication,
    with the whole hours of delay."""
    delay = arrival_delay_micros(corpus)
    return (corpus.select("article_id", delay.alias("delay"))
            .where(F.col("delay") > max_delay_hours * MICROS_PER_HOUR)
            .select("article_id",
                    F.floor(F.col("delay") / F.lit(MICROS_PER_HOUR)).cast("bigint")
                    .alias("delay_hours")))


def late_article_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return late_article_audit(tables.news_corpus(spark, root))


def approx_distinct_articles(corpus: DataFrame, symbols: DataFrame,
                             lg_config_k: int = 15) -> DataFrame:
    """Per mentioned symbol and publish month, an estimate of the distinct
    article urls.

    The HLL sketch keeps exact hash coupons while a group is small and
    switches to 2^lg_config_k registers (about 0.6% standard error at 15)
    when it grows, so small groups are counted exactly and large ones within
    a few percent. Sketches merge partial results before the shuffle, so a
    symbol that most articles mention costs one fixed-size sketch per task.
    """
    pairs = mentioned_symbols(corpus.withColumn("Day", compact_day("time_published")),
                              symbols, "Day", "url").where(F.col("Day").isNotNull())
    sketch = F.hll_sketch_agg("url", lg_config_k)
    return pairs.groupBy("Stock", month_start("Day").alias("month")).agg(
        F.hll_sketch_estimate(sketch).alias("approx_urls"))


def approx_distinct_articles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_articles(tables.news_corpus(spark, root), tables.tickers(spark, root))


def _story_edges(corpus: DataFrame) -> DataFrame:
    """Article-to-key links: its url, and its trimmed lower-case title when
    that is not empty."""
    title = F.lower(F.trim("title"))
    by_url = corpus.where(F.col("url").isNotNull()).select(
        "article_id", F.concat(F.lit("u:"), "url").alias("key"))
    by_title = corpus.where(title.isNotNull() & (title != "")).select(
        "article_id", F.concat(F.lit("t:"), title).alias("key"))
    return by_url.unionByName(by_title)


def story_labels(corpus: DataFrame) -> DataFrame:
    """Connected components of archive entries linked by a shared url or a
    shared non-empty title (trimmed, lower-cased): each article with the
    smallest id of its cluster as ``cluster_id``."""
    labels = linked_labels(_story_edges(corpus))
    return corpus.select("article_id").join(labels, "article_id", "left").select(
        "article_id", F.coalesce("label", "article_id").alias("cluster_id"))


def linked_labels(edges: DataFrame) -> DataFrame:
    """Per ``article_id`` of the links to a ``key`` the smallest id that it is linked
    to through shared keys, as ``label``.

    Labels propagate through the article-key graph: every key takes the
    smallest label of its articles, every article the smallest label of its
    keys, and then the label of its label (pointer jumping). Each round is a
    few map-side combinable aggregations and equi-joins; a key shared by a
    huge number of articles reduces to one row per task before its shuffle.
    Each round's labels are checkpointed to the shared folder, cutting the
    lineage so a lost executor recomputes one round, not all of them. Labels only
    fall, so the rounds end when none changes.
    """
    shared_dir(edges.sparkSession)
    edges = edges.checkpoint()
    key_min = edges.groupBy("key").agg(F.min("article_id").alias("label"))
    labels = (edges.join(key_min, "key").groupBy("article_id")
              .agg(F.min("label").alias("label"))).checkpoint()
    while True:
        key_label = edges.join(labels, "article_id").groupBy("key").agg(
            F.min("label").alias("label"))
        spread = edges.join(key_label, "key").groupBy("article_id").agg(
            F.min("label").alias("label"))
        parent = spread.select(F.col("article_id").alias("label"),
                               F.col("label").alias("parent"))
        jumped = (spread.join(parent, "label", "left")
                  .select("article_id",
                          F.least("label", F.coalesce("parent", "label")).alias("label"))
                  ).checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "article_id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def article_clusters(corpus: DataFrame) -> DataFrame:
    """Story clusters (see ``story_labels``) with each cluster's size."""
    members = story_labels(corpus)
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "cluster_id").select("article_id", "cluster_id", "cluster_size")


def article_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return article_clusters(tables.news_corpus(spark, root))


def source_lead_lag(corpus: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per outlet domain, over the stories (story clusters) it shares with at
    least one other domain: how many there are, how many it broke (its first
    article came strictly before every other domain's) and by how many hours
    its first article preceded the story's first appearance on another domain
    (average, least and most; negative when it followed). Articles without a
    domain or a valid publish time take no part.

    Each story reduces to one row per domain, then to its earliest domain and
    the earliest time among the other domains, all with map-side combinable
    aggregations, so a story covered by a huge number of articles never sits
    in one task as articles. That per-story, per-domain table is read three
    times, so it is checkpointed once to the shared folder instead of
    rescanning the archive for each use.
    """
    shared_dir(corpus.sparkSession)
    timed = corpus.select(
        "article_id", "source_domain",
        publish_instant("time_published").alias("published"),
    ).where(F.col("source_domain").isNotNull() & F.col("published").isNotNull())
    seen = (timed.join(clusters.select("article_id", "cluster_id"), "article_id")
            .groupBy("cluster_id", "source_domain")
            .agg(F.min("published").alias("first_seen"))).checkpoint()
    leader = seen.groupBy("cluster_id").agg(
        F.min(F.struct("first_seen", "source_domain")).alias("leader"))
    runner_up = (seen.join(leader, "cluster_id")
                 .where(F.col("source_domain") != F.col("leader.source_domain"))
                 .groupBy("cluster_id")
                 .agg(F.min("first_seen").alias("other_first_seen")))
    stories = leader.join(runner_up, "cluster_id")
    elsewhere = F.when(F.col("source_domain") == F.col("leader.source_domain"),
                       F.col("other_first_seen")).otherwise(F.col("leader.first_seen"))
    lead_hours = ((F.unix_micros(elsewhere) - F.unix_micros("first_seen"))
                  / F.lit(MICROS_PER_HOUR))
    rows = seen.join(stories, "cluster_id").select("source_domain",
                                                   lead_hours.alias("lead_hours"))
    return rows.groupBy("source_domain").agg(
        F.count(F.lit(1)).alias("n_stories"),
        F.count(F.when(F.col("lead_hours") > 0, True)).alias("n_broke"),
        F.avg("lead_hours").alias("avg_lead_hours"),
        F.min("lead_hours").alias("min_lead_hours"),
        F.max("lead_hours").alias("max_lead_hours"),
    )


def source_lead_lag_job(spark: SparkSession, root: str) -> DataFrame:
    archive = tables.news_corpus(spark, root)
    return source_lead_lag(archive, story_labels(archive))


def outlet_score_bias(corpus: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per outlet domain, how its articles' scores differ from the same
    stories' articles on other domains: over every scored article whose story
    (story cluster) has scored articles on another domain, the articles and
    stories compared, the articles' mean score, the mean of the other
    domains' mean story scores they are compared with, and the mean
    difference (``avg_bias``; above 0 when the domain scores the same news
    more positively). Articles without a domain or a score (or with a NaN
    score) take no part.

    Each story reduces to one row of sums per domain and one row per story;
    the other domains' mean is the story's sums minus the domain's own, so
    no article is ever paired with another.
    """
    scored = corpus.select(
        "article_id", "source_domain",
        F.col("overall_sentiment_score").cast("double").alias("score"),
    ).where(F.col("source_domain").isNotNull() & F.col("score").isNotNull()
            & ~F.isnan("score"))
    per_domain = (scored.join(clusters.select("article_id", "cluster_id"), "article_id")
                  .groupBy("cluster_id", "source_domain")
                  .agg(F.sum("score").alias("s"), F.count(F.lit(1)).alias("n")))
    per_story = per_domain.groupBy("cluster_id").agg(
        F.sum("s").alias("story_s"), F.sum("n").alias("story_n"))
    compared = (per_domain.join(per_story, "cluster_id")
                .where(F.col("story_n") > F.col("n"))
                .withColumn("other_mean", (F.col("story_s") - F.col("s"))
                            / (F.col("story_n") - F.col("n"))))
    n = F.sum("n")
    return compared.groupBy("source_domain").agg(
        n.alias("n_articles"),
        F.count(F.lit(1)).alias("n_stories"),
        (F.sum("s") / n).alias("avg_score"),
        (F.sum(F.col("n") * F.col("other_mean")) / n).alias("avg_other_score"),
        ((F.sum("s") - F.sum(F.col("n") * F.col("other_mean"))) / n).alias("avg_bias"),
    )


def outlet_score_bias_job(spark: SparkSession, root: str) -> DataFrame:
    archive = tables.news_corpus(spark, root)
    return outlet_score_bias(archive, story_labels(archive))
