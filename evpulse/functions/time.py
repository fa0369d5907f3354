"""Timestamp parsing and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from evpulse.functions.numeric import col

# Accepted text: yyyy-MM-dd HH:mm:ss with an optional .S to .SSS fraction, and a
# space or T between date and time.
TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,3})?$"


# Characters trimmed from both ends of the text before parsing.
_SPACE = " \t\n\r\f\u000b"


def strip_space(c: str | Column) -> Column:
    return F.trim(col(c), F.lit(_SPACE))


def parse_timestamp(c: str | Column) -> Column:
    """Parse telemetry time text as a UTC timestamp; anything else is null.

    The text must match the pattern and be a real calendar time (month 13,
    February 30 or second 60 give null). One regular expression checks the shape;
    the text with a ``Z`` zone suffix is then cast to a timestamp, which uses
    Spark's built-in timestamp parser and makes the result independent of the
    session time zone.
    """
    s = strip_space(c)
    return F.when(s.rlike(TIMESTAMP_PATTERN), F.concat(s, F.lit("Z")).try_cast("timestamp"))


def _unix_days(ts: str | Column) -> Column:
    return F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(_unix_days(ts).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """UTC hour 0-23."""
    return F.pmod(F.floor(F.unix_micros(col(ts)) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def day_of_week(ts: str | Column) -> Column:
    """0 = Monday to 6 = Sunday, on the UTC date (1970-01-01 was a Thursday)."""
    return F.pmod(_unix_days(ts) + 3, F.lit(7)).cast("int")


def is_weekend(ts: str | Column) -> Column:
    return F.when(day_of_week(ts) >= 5, 1).otherwise(0)


def time_period(hour: str | Column) -> Column:
    """Time of day, bounds inclusive, first match wins; a null hour is daytime."""
    h = col(hour)
    return (
        F.when(h.between(7, 9), "morning_peak")
        .when(h.between(17, 19), "evening_peak")
        .when((h >= 22) | (h <= 6), "night")
        .otherwise("daytime")
    )
