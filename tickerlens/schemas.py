"""Fixed schemas of the staged tables, the warehouse table and the parts of the
raw JSON responses that the jobs read.

Staged inputs are always read with these schemas, never inferred, so a column
that is missing or mistyped in a file shows up as NULL instead of silently
changing the table's shape.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    FloatType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Staged daily prices, in the column order of the staged CSV files.
PRICE_COLUMNS = ["Stock_Name", "Stock", "Day", "Value"]
PRICES = StructType([
    StructField("Stock_Name", StringType()),
    StructField("Stock", StringType()),
    StructField("Day", DateType()),
    StructField("Value", FloatType()),
])

# Staged articles, in the column order of the staged CSV files.
ARTICLE_COLUMNS = ["Stock_Name", "Stock", "Time", "Day", "URL", "Title", "Sentiment",
                   "Record_Count"]
ARTICLES = StructType([
    StructField("Stock_Name", StringType()),
    StructField("Stock", StringType()),
    StructField("Time", StringType()),
    StructField("Day", DateType()),
    StructField("URL", StringType()),
    StructField("Title", StringType()),
    StructField("Sentiment", FloatType()),
    StructField("Record_Count", IntegerType()),
])

# The staged tables as landed in the lake also carry the file they came from.
PRICE_ROWS = StructType(PRICES.fields + [StructField("source_file", StringType())])
ARTICLE_ROWS = StructType(ARTICLES.fields + [StructField("source_file", StringType())])

# The warehouse fact table: join keys first, then price, then article columns.
FACT_COLUMNS = ["Day", "Stock", "Stock_Name", "Value", "Time", "URL", "Title", "Sentiment",
                "Record_Count"]
FACT = StructType([
    StructField("Day", DateType()),
    StructField("Stock", StringType()),
    StructField("Stock_Name", StringType()),
    StructField("Value", FloatType()),
    StructField("Time", StringType()),
    StructField("URL", StringType()),
    StructField("Title", StringType()),
    StructField("Sentiment", FloatType()),
    StructField("Record_Count", IntegerType()),
])

# JSON key of the daily series in a price response, and of the adjusted close
# inside one day's entry.
SERIES_KEY = "Time Series (Daily)"
ADJUSTED_CLOSE_KEY = "5. adjusted close"

# Only the adjusted close is declared, so the parser drops the other seven
# fields of every day. Leaves are strings: quoted and bare numbers both parse.
PRICE_PAYLOAD = StructType([
    StructField(SERIES_KEY, MapType(StringType(), StructType([
        StructField(ADJUSTED_CLOSE_KEY, StringType()),
    ]))),
])

# The four fields of a feed item that the jobs use; the score is read as text
# so that a number and a quoted number give the same value.
FEED_ITEM = StructType([
    StructField("time_published", StringType()),
    StructField("url", StringType()),
    StructField("title", StringType()),
    StructField("overall_sentiment_score", StringType()),
])
NEWS_PAYLOAD = StructType([StructField("feed", ArrayType(FEED_ITEM))])

# A feed item with its per-ticker scores, for the jobs that compare a
# ticker's own score with the whole article's.
TICKER_SCORE = StructType([
    StructField("ticker", StringType()),
    StructField("ticker_sentiment_score", StringType()),
    StructField("relevance_score", StringType()),
])
SCORED_FEED_ITEM = StructType(FEED_ITEM.fields + [
    StructField("ticker_sentiment", ArrayType(TICKER_SCORE)),
])
SCORED_NEWS_PAYLOAD = StructType([StructField("feed", ArrayType(SCORED_FEED_ITEM))])
