"""Parsing of the tracker's timestamp texts into UTC wall-clock values.

The tracker writes instants as ``2024-03-01T10:30:00.000-0300`` (offset
``±hhmm``, ``±hh:mm`` or ``Z``; sometimes no fraction or no offset, meaning
UTC).  They are converted to ``timestamp_ntz`` values holding the UTC wall
clock.  The conversion only uses the offset in the text, never the session
time zone, so results are the same on any cluster configuration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INSTANT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}:?\d{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """ISO-8601 text -> UTC ``timestamp_ntz``; NULL for empty or bad text."""
    text = _col(text)
    local = F.concat_ws(" ", F.regexp_extract(text, _INSTANT, 1), F.regexp_extract(text, _INSTANT, 2))
    wall = local.try_cast("timestamp_ntz")
    offset = F.regexp_extract(text, _INSTANT, 4)
    digits = F.regexp_replace(offset, "[^0-9]", "")
    minutes = (F.substring(digits, 1, 2).try_cast("int") * 60
               + F.substring(digits, 3, 2).try_cast("int"))
    signed = F.when(F.substring(offset, 1, 1) == "-", -minutes).otherwise(minutes)
    shift = F.coalesce(signed, F.lit(0))
    return F.when(wall.isNotNull(), F.timestamp_add("MINUTE", -shift, wall))


def parse_date(text) -> Column:
    """``YYYY-MM-DD`` text -> date; NULL for empty or bad text."""
    text = _col(text)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))


def date_midnight(text) -> Column:
    """``YYYY-MM-DD`` text -> ``timestamp_ntz`` at midnight."""
    return parse_date(text).cast("timestamp_ntz")


def days_between(start, end) -> Column:
    """(end - start) in exact elapsed seconds / 86400, as a double."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(86400e6)


def hours_between(start, end) -> Column:
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(3600e6)


def utc_wall_clock(instant) -> Column:
    """A timestamp as UTC wall clock, whatever the session's time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(instant).cast("timestamp_ntz"))


def as_of_literal(as_of) -> Column:
    """The evaluation instant as a ``timestamp_ntz`` literal."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def today_literal(as_of) -> Column:
    """Midnight of the evaluation date, as ``timestamp_ntz``."""
    return F.lit(as_of.strftime("%Y-%m-%d")).cast("date").cast("timestamp_ntz")
