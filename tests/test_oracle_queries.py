"""Every job that has reference SQL is compared with DuckDB over the same
tables, on the smallest scale and on the copy with nulls, repeats and
repeated keys."""

import pytest

from tests.helpers import assert_matches_sql, data_root
from tickerlens.operators import archive_index, audit, batches, correlation, corpus, fact, \
    ingest, reports, signals, staged, warehouse

CASES = {
    "dashboard_levels": (reports.dashboard_levels_job, reports.DASHBOARD_LEVELS_SQL),
    "archive_index": (archive_index.archive_index_job, archive_index.MONTHLY_COUNTS_SQL),
    "news_event_study": (signals.news_event_study_job, signals.NEWS_EVENT_STUDY_SQL),
    "tone_portfolio": (signals.tone_portfolio_job, signals.TONE_PORTFOLIO_SQL),
    "topic_move": (signals.topic_move_job, signals.TOPIC_MOVE_SQL),
    "daily_trend": (reports.daily_trend_job, reports.DAILY_TREND_SQL),
    "daily_extremes": (reports.daily_extremes_job, reports.DAILY_EXTREMES_SQL),
    "ticker_summary": (reports.ticker_summary_job, reports.TICKER_SUMMARY_SQL),
    "weekly_trend": (reports.weekly_trend_job, reports.WEEKLY_TREND_SQL),
    "top_positive_articles": (reports.top_positive_articles_job,
                              reports.TOP_POSITIVE_ARTICLES_SQL),
    "top_negative_articles": (reports.top_negative_articles_job,
                              reports.TOP_NEGATIVE_ARTICLES_SQL),
    "stock_history": (reports.stock_history_job, reports.STOCK_HISTORY_SQL),
    "sector_sentiment": (reports.sector_sentiment_job, reports.SECTOR_SENTIMENT_SQL),
    "top_caps_per_sector": (reports.top_caps_per_sector_job, reports.TOP_CAPS_PER_SECTOR_SQL),
    "weekly_sector_trend": (reports.weekly_sector_trend_job, reports.WEEKLY_SECTOR_TREND_SQL),
    "weekly_sector_rotation": (reports.weekly_sector_rotation_job,
                               reports.WEEKLY_SECTOR_ROTATION_SQL),
    "dedupe_fact": (warehouse.dedupe_fact_job, warehouse.DEDUPE_FACT_SQL),
    "fact_reload_conflicts": (warehouse.fact_reload_conflicts_job,
                              warehouse.FACT_RELOAD_CONFLICTS_SQL),
    "placeholder_days": (warehouse.placeholder_days_job, warehouse.PLACEHOLDER_DAYS_SQL),
    "build_fact": (fact.build_fact_job, fact.BUILD_FACT_SQL),
    "join_prices_articles": (fact.join_prices_articles_job, fact.JOIN_PRICES_ARTICLES_SQL),
    "prices_in_period": (staged.prices_in_period_job, staged.PRICES_IN_PERIOD_SQL),
    "unpriced_news": (staged.unpriced_news_job, staged.UNPRICED_NEWS_SQL),
    "daily_returns": (staged.daily_returns_job, staged.DAILY_RETURNS_SQL),
    "price_gaps": (staged.price_gaps_job, staged.PRICE_GAPS_SQL),
    "article_dedup": (staged.article_dedup_job, staged.ARTICLE_DEDUP_SQL),
    "price_sentiment_correlation": (correlation.price_sentiment_correlation_job,
                                    correlation.PRICE_SENTIMENT_CORRELATION_SQL),
    "lagged_correlation": (correlation.lagged_correlation_job,
                           correlation.LAGGED_CORRELATION_SQL),
    "rolling_correlation": (correlation.rolling_correlation_job,
                            correlation.ROLLING_CORRELATION_SQL),
    "cap_bucket_correlation": (correlation.cap_bucket_correlation_job,
                               correlation.CAP_BUCKET_CORRELATION_SQL),
    "sentiment_regression": (correlation.sentiment_regression_job,
                             correlation.SENTIMENT_REGRESSION_SQL),
    "late_news_payloads": (ingest.late_news_payloads_job, ingest.LATE_NEWS_PAYLOADS_SQL),
    "run_weeks": (batches.run_weeks_job, batches.RUN_WEEKS_SQL),
    "batch_requests": (batches.batch_requests_job, batches.BATCH_REQUESTS_SQL),
    "unknown_run_symbols": (batches.unknown_run_symbols_job, batches.UNKNOWN_RUN_SYMBOLS_SQL),
    "match_tickers": (corpus.match_tickers_job, corpus.MATCH_TICKERS_SQL),
    "filter_topic": (corpus.filter_topic_job, corpus.FILTER_TOPIC_SQL),
    "corpus_publish_day": (corpus.corpus_publish_day_job, corpus.CORPUS_PUBLISH_DAY_SQL),
    "source_breakdown": (corpus.source_breakdown_job, corpus.SOURCE_BREAKDOWN_SQL),
    "topic_sentiment": (corpus.topic_sentiment_job, corpus.TOPIC_SENTIMENT_SQL),
    "sentiment_label_check": (corpus.sentiment_label_check_job,
                              corpus.SENTIMENT_LABEL_CHECK_SQL),
    "run_load_audit": (audit.run_load_audit_job, audit.RUN_LOAD_AUDIT_SQL),
    "sentiment_move_size": (audit.sentiment_move_size_job, audit.SENTIMENT_MOVE_SIZE_SQL),
    "news_volume_move": (audit.news_volume_move_job, audit.NEWS_VOLUME_MOVE_SQL),
    "earnings_news_move": (audit.earnings_news_move_job, audit.EARNINGS_NEWS_MOVE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_root(scale)
    assert_matches_sql(job(spark, root), root, sql)
