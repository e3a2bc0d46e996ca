"""Time expressions that never fail and never depend on the session time zone.

Creation times arrive as epoch milliseconds: a JSON number on a post, text on
an embedded status. They become timestamps in whole seconds, the fraction
dropped toward zero, and bad values become null instead of failing the job.
Day and hour arithmetic is done on epoch seconds, so results are the same
whatever ``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-second bounds of Spark's timestamp type: 0001-01-01 to 9999-12-31.
MIN_SECONDS = -62135596800
MAX_SECONDS = 253402300799

# Plain decimal text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _seconds_to_timestamp(seconds: Column) -> Column:
    return F.when(
        seconds.between(MIN_SECONDS, MAX_SECONDS), F.timestamp_seconds(seconds)
    )


def millis_to_seconds(millis: Column) -> Column:
    """Epoch milliseconds (integral) to whole epoch seconds, truncated toward zero."""
    return (millis.cast("decimal(20,0)") / 1000).cast("long")


def millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds (bigint) to a whole-second timestamp; null when out of range."""
    return _seconds_to_timestamp(millis_to_seconds(millis))


def millis_text_to_timestamp(text: Column) -> Column:
    """Epoch milliseconds written as decimal text to a whole-second timestamp.

    Anything that is not a plain decimal number (dates, words, exponents) and
    anything outside the timestamp range gives null.
    """
    whole = F.regexp_replace(F.substring_index(text, ".", 1), r"\A([+-]?)\z", "$10")
    millis = F.when(text.rlike(DECIMAL_TEXT), whole.try_cast("decimal(38,0)"))
    return _seconds_to_timestamp((millis / 1000).try_cast("long"))


def shift_to_zone(ts: Column, time_zone: str = "UTC") -> Column:
    """Move an instant so that its UTC wall clock reads as the wall clock in ``time_zone``."""
    if time_zone.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return ts
    return F.from_utc_timestamp(ts, time_zone)


def utc_date(ts: Column, time_zone: str = "UTC") -> Column:
    """Calendar date of an instant in ``time_zone`` (UTC by default)."""
    seconds = F.unix_seconds(shift_to_zone(ts, time_zone))
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def truncate_to(ts: Column, seconds: int) -> Column:
    """Floor an instant to a multiple of ``seconds`` since the epoch (hours, 15 minutes)."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def date_parts(ts: Column, time_zone: str = "UTC") -> tuple[Column, Column, Column]:
    """Zero-padded Year, Month and Day strings of an instant in ``time_zone``."""
    text = utc_date(ts, time_zone).cast("string")
    return (
        F.substring(text, 1, 4),
        F.substring(text, 6, 2),
        F.substring(text, 9, 2),
    )


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def format_utc_seconds(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an instant, always in UTC."""
    s = F.unix_seconds(ts)
    of_day = F.pmod(s, F.lit(86400))
    return F.concat(
        utc_date(ts).cast("string"), F.lit(" "),
        _two_digits(F.floor(of_day / 3600)), F.lit(":"),
        _two_digits(F.floor(F.pmod(of_day, F.lit(3600)) / 60)), F.lit(":"),
        _two_digits(F.pmod(of_day, F.lit(60))),
    )
