"""Decoding raw market-data responses.

A response body is *usable* when it is a non-empty JSON object. Bodies are
read with ``from_json`` and an explicit schema holding only the fields the
jobs use, so the parser never materialises the other fields and never infers
a column per day key; each body is parsed once, and only the few that the
typed parser rejects are read again, entry by entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from tickerlens import schemas


CORRUPT = "_corrupt_record"
STRICT = {"allowSingleQuotes": "false"}


def _with_corrupt(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(CORRUPT, StringType())])


def body_missing(body: Column | str = "body") -> Column:
    """True when no response text arrived: NULL or empty body."""
    b = F.col(body) if isinstance(body, str) else body
    return b.isNull() | (F.length(b) == 0)


def _decoded(payloads: DataFrame, schema: StructType, out: str) -> DataFrame:
    """Parse each body once with ``schema`` (one field) plus a corrupt-record column.

    Only a body that the typed parser flags is read again, its field as plain
    text and then entry by entry, so that one odd entry costs that entry alone.
    """
    field = schema.fields[0]
    parsed = F.from_json(F.col("body"), _with_corrupt(schema), STRICT)
    # A one-element generator pins the parse to a single evaluation per body:
    # the optimizer neither copies the parsed column into later expressions
    # nor pushes filters on it below the generator, which would parse again.
    pinned = payloads.select("*", F.explode(F.array(parsed)).alias("_parsed"))
    flagged = F.col("_parsed")[CORRUPT].isNotNull()
    text = StructType([StructField(field.name, StringType())])
    again = F.from_json(F.col("body"), _with_corrupt(text), STRICT)
    trimmed = F.btrim(F.col("body"), F.lit(" \t\r\n"))
    parses = (~body_missing("body") & trimmed.startswith("{") & trimmed.endswith("}")
              & (~flagged | again[CORRUPT].isNull()))
    content = F.when(flagged, _by_entry(again[field.name], field.dataType)).otherwise(
        F.col("_parsed")[field.name])
    return (pinned
            .withColumn("parses", F.coalesce(parses, F.lit(False)))
            .withColumn(out, F.when(F.col("parses"), content))
            .drop("_parsed"))


def _by_entry(text: Column, kind: ArrayType | MapType) -> Column:
    """A list or an object read entry by entry; what is no object itself becomes
    an entry without fields. NULL if the text is neither."""
    if isinstance(kind, ArrayType):
        items = F.from_json(text, ArrayType(StringType()), STRICT)
        return F.transform(items, lambda item: F.from_json(item, kind.elementType, STRICT))
    days = F.from_json(text, MapType(StringType(), StringType()), STRICT)
    return F.transform_values(days, lambda _, day: F.from_json(day, kind.valueType, STRICT))


def with_price_series(payloads: DataFrame) -> DataFrame:
    """Adds ``parses`` and ``series`` (map of day key to a struct holding the
    adjusted close text; NULL without a usable series) to price responses."""
    return _decoded(payloads, schemas.PRICE_PAYLOAD, "series")


def with_news_feed(payloads: DataFrame) -> DataFrame:
    """Adds ``parses`` and ``feed`` (array of item structs; NULL when the body
    holds no list under 'feed') to news responses."""
    return _decoded(payloads, schemas.NEWS_PAYLOAD, "feed")


def with_scored_news_feed(payloads: DataFrame) -> DataFrame:
    """Like ``with_news_feed``, with each item's per-ticker scores as well."""
    return _decoded(payloads, schemas.SCORED_NEWS_PAYLOAD, "feed")


def payload_reason(missing: Column, parses: Column, has_content: Column,
                   missing_content: str) -> Column:
    """Why a response is unusable, or NULL when it is usable."""
    return (F.when(missing, F.lit("no_response"))
            .when(~parses, F.lit("malformed_json"))
            .when(~has_content, F.lit(missing_content)))
