"""Calendar expressions.

Every expression here is independent of the session time zone: dates are
parsed with explicit patterns, and instants are built from epoch seconds, so
a job gives the same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# A publish time: 8-digit date, 'T', hour and minute, optional seconds.
_PUBLISH_TIME = r"^([0-9]{8})T([0-9]{2})([0-9]{2})([0-9]{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text: Column | str) -> Column:
    """A ``YYYY-MM-DD`` text with nothing around it, as a date; else NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(t, "yyyy-MM-dd"))


def compact_day(text: Column | str) -> Column:
    """The date in the first eight characters of a compact publish time
    (``YYYYMMDD...``), without any time-zone shift; NULL if they are not a
    valid date."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{8}"), F.try_to_date(F.substring(t, 1, 8), "yyyyMMdd"))


def publish_instant(text: Column | str) -> Column:
    """A compact UTC publish time ``YYYYMMDDTHHMM[SS]`` as a timestamp; NULL if
    it does not parse. Missing seconds count as 0."""
    t = _col(text)
    day = F.try_to_date(F.regexp_extract(t, _PUBLISH_TIME, 1), "yyyyMMdd")
    hour = F.regexp_extract(t, _PUBLISH_TIME, 2).cast("int")
    minute = F.regexp_extract(t, _PUBLISH_TIME, 3).cast("int")
    second = F.coalesce(F.nullif(F.regexp_extract(t, _PUBLISH_TIME, 4), F.lit("")).cast("int"),
                        F.lit(0))
    seconds = (F.unix_date(day).cast("bigint") * SECONDS_PER_DAY
               + hour * 3600 + minute * 60 + second)
    valid = t.rlike(_PUBLISH_TIME) & day.isNotNull() & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(valid, F.timestamp_seconds(seconds))


def date_micros(day: Column | str) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date."""
    return F.unix_date(_col(day)).cast("bigint") * MICROS_PER_DAY


def week_monday(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(day), "week")


def month_start(day: Column | str) -> Column:
    """The first day of the date's month."""
    return F.trunc(_col(day), "month")


def iso_weekday(day: Column | str) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return ((F.dayofweek(_col(day)) + 5) % 7 + 1).cast("int")


def is_weekday(day: Column | str) -> Column:
    return ~F.dayofweek(_col(day)).isin(1, 7)


def week_starts(start: Column | str, end: Column | str) -> Column:
    """Array of the start, then every seventh day strictly before the end.
    The start is always included, even when the end is not after it."""
    s, e = _col(start), _col(end)
    return F.sequence(s, F.greatest(s, F.date_sub(e, 1)), F.expr("INTERVAL 7 DAYS"))


def compact_midnight(day: Column | str) -> Column:
    """A date as the request-window bound ``YYYYMMDDT0000``."""
    return F.concat(F.date_format(_col(day), "yyyyMMdd"), F.lit("T0000"))


def batch_key(symbol: Column | str, week_start: Column | str) -> Column:
    """``<symbol>_<YYYY-MM-DD>``, the key a news request is filed under."""
    return F.concat_ws("_", _col(symbol), F.date_format(_col(week_start), "yyyy-MM-dd"))


def batch_key_symbol(key: Column | str) -> Column:
    """The symbol of a batch key: the text before the last underscore, so
    class-share symbols such as ``BRX_B`` survive."""
    return F.regexp_extract(_col(key), r"^(.*)_[^_]*$", 1)
