"""Local wall-clock text <-> instants, independent of the session time zone.

Times inside messages and extracts are local text ``yyyy-MM-dd HH:mm:ss`` at a
fixed offset (the app's region is UTC+08:00). Parsing appends the offset to
the text and reads it with an offset pattern; rendering shifts epoch seconds
and splits them into a date and a second of the day, so neither depends on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET = "+08:00"
TEXT_PATTERN = "yyyy-MM-dd HH:mm:ss"
# Exact shape of a local time text; anything else (a 'T', fractions, a zone) is rejected.
TEXT_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _offset_seconds(offset: str) -> int:
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 3600 + int(minutes) * 60)


def parse_local(col: Column | str, offset: str = LOCAL_OFFSET) -> Column:
    """Local text ``yyyy-MM-dd HH:mm:ss`` at ``offset`` to an instant; other forms give null."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_timestamp(F.concat(c, F.lit(" " + offset)), F.lit(TEXT_PATTERN + " XXX"))
    return F.when(c.rlike(TEXT_SHAPE), parsed)


def _local_day_and_second(col: Column | str, offset: str) -> tuple[Column, Column]:
    """Local calendar date and second of the day of an instant at ``offset``, by integer arithmetic."""
    c = F.col(col) if isinstance(col, str) else col
    secs = F.unix_seconds(c) + F.lit(_offset_seconds(offset))
    days = F.floor(secs / F.lit(86400))
    return F.date_from_unix_date(days.cast("int")), secs - days * F.lit(86400)


def format_local(col: Column | str, offset: str = LOCAL_OFFSET) -> Column:
    """An instant as local text ``yyyy-MM-dd HH:mm:ss`` at ``offset`` (whole seconds).

    Built from epoch seconds with integer arithmetic and a date, so no
    session time zone (and no daylight-saving gap in it) can shift the text.
    """
    day, second = _local_day_and_second(col, offset)
    text = F.format_string("%s %02d:%02d:%02d", day.cast("string"), (second / 3600).cast("int"),
                           ((second % 3600) / 60).cast("int"), (second % 60).cast("int"))
    return F.when(day.isNotNull(), text)


def local_date(col: Column | str, offset: str = LOCAL_OFFSET) -> Column:
    """The calendar date of an instant at ``offset``."""
    return _local_day_and_second(col, offset)[0]


def local_day_number(col: Column | str, offset: str = LOCAL_OFFSET) -> Column:
    """The local date of an instant as the number ``yyyymmdd``."""
    day = local_date(col, offset)
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def instant_lit(value: datetime.datetime) -> Column:
    """A timestamp literal for an instant; a naive datetime is read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=datetime.timezone.utc)
    micros = (value - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)) // datetime.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
