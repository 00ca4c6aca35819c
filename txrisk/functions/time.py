"""Time columns of a payment: repair, parse, calendar parts, flags and buckets.

All are native column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a payment time in the landed files.
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The exact shape that form must have: no padding, no other separators.
DATETIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Payment messages carry UTC times with a closing Z, or the landed form.
UTC_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z\z"
# Scoring requests may carry any ISO-8601 time to the second.
ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_hour_24(c, roll_date: bool = False) -> Column:
    """Hour ``24`` (characters 12-13) becomes ``00``.

    By default the date stays as written, so ``2019-11-09 24:13:05`` becomes
    ``2019-11-09 00:13:05``; with ``roll_date`` the text moves to the next day.
    """
    c = _col(c)
    is24 = F.substring(c, 12, 2) == F.lit("24")
    fixed = F.concat(F.substring(c, 1, 11), F.lit("00"), F.substr(c, F.lit(14)))
    if roll_date:
        parsed = F.try_to_timestamp(fixed, F.lit(DATETIME_FORMAT))
        fixed = F.coalesce(F.date_format(parsed + F.expr("INTERVAL 1 DAY"), DATETIME_FORMAT), fixed)
    return F.when(is24, fixed).otherwise(c)


def parse_timestamp(c) -> Column:
    """Text of exactly ``yyyy-MM-dd HH:mm:ss`` to a timestamp in the session zone; null otherwise.

    The shape check admits only that exact form, after which Spark's own string cast
    (which rejects impossible dates such as February 30) is both strict and the fastest
    parser available.
    """
    c = _col(c)
    return F.when(c.rlike(DATETIME_SHAPE), c.try_cast("timestamp"))


def parse_message_time(c) -> Column:
    """Time of a payment message: ISO-8601 in UTC with a closing ``Z``, or the plain landed form."""
    c = _col(c)
    return F.when(c.rlike(UTC_SHAPE) | c.rlike(DATETIME_SHAPE), c.try_cast("timestamp"))


def parse_request_time(c) -> Column:
    """Time of a scoring request: ISO-8601, with or without fraction and zone."""
    c = _col(c)
    zoned = F.regexp_replace(c, r"([+-]\d{2}):?(\d{2})?\z", "$1:$2")
    full = F.when(zoned.rlike(r"[+-]\d{2}:\z"), F.concat(zoned, F.lit("00"))).otherwise(zoned)
    has_zone = c.rlike(r":\d{2}(\.\d+)?[+-]\d{2}(:?\d{2})?\z")
    return F.when(c.rlike(ISO_SHAPE), F.when(has_zone, full).otherwise(c).try_cast("timestamp"))


def epoch_seconds(ts) -> Column:
    return F.unix_seconds(_col(ts))


def floor_div(c, n: int) -> Column:
    """Integer floor division, correct for negative values too."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def time_bucket(ts, seconds: int = 3600) -> Column:
    """Epoch seconds over the bucket width, floored."""
    return floor_div(epoch_seconds(ts), seconds)


def weekend_flag(ts) -> Column:
    """1 on Saturday and Sunday, else 0; null for a null time."""
    return (F.weekday(_col(ts)) >= 5).cast("int")


def night_flag(ts, last_hour: int = 6) -> Column:
    """1 from midnight through ``last_hour``:59:59, else 0."""
    return (F.hour(_col(ts)) <= last_hour).cast("int")


def calendar_columns(ts) -> dict[str, Column]:
    ts = _col(ts)
    return {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)}


def format_request_time(ts) -> Column:
    return F.date_format(_col(ts), DATETIME_FORMAT)


def format_message_time(ts) -> Column:
    """ISO text with milliseconds and ``Z``, as result and payment messages carry it."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
