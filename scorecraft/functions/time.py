"""Event-time text to wall-clock timestamps, and whole-day differences.

Accepted text: ``YYYY-MM-DD``, then ``T`` or one space, ``HH:MM:SS``, an optional
fraction, then nothing, ``Z`` or an offset ``+HH:MM`` / ``-HH:MM``. The written wall
clock is kept and any zone or offset is ignored (``10:00+03:00`` is hour 10), so the
result is a ``timestamp_ntz``. Impossible dates or times give NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)

_DAY_MICROS = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Wall-clock ``timestamp_ntz`` of well-formed event-time text, else NULL.

    One regular-expression test checks the shape; the date and time are then sliced
    by position (fixed width), the fraction cut to microseconds, and the cast rejects
    impossible calendar dates and times (``2024-02-30``, ``25:61:00``).
    """
    t = _col(text)
    frac = F.when(F.substring(t, 20, 1) == ".",
                  F.substring(F.regexp_extract(t, r"^.{19}(\.[0-9]+)", 1), 1, 7)).otherwise(F.lit(""))
    wall = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8), frac)
    return F.when(t.rlike(TIME_PATTERN), wall.try_cast("timestamp_ntz"))


def time_text_ok(text) -> Column:
    """True when the text is a valid event time under the accepted format."""
    return parse_event_time(text).isNotNull()


def _micros_of_day(ts: Column) -> Column:
    return (
        F.hour(ts).cast("long") * 3_600_000_000
        + F.minute(ts).cast("long") * 60_000_000
        + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    )


def elapsed_days(later, earlier) -> Column:
    """floor((later - earlier) / 24 h) on wall-clock timestamps.

    6 days 14 hours gives 6; 10 hours in the future gives -1. Computed from calendar
    dates and time of day, so it is exact and independent of the session time zone.
    """
    a, b = _col(later), _col(earlier)
    days = F.datediff(F.to_date(a), F.to_date(b)).cast("long")
    return days - F.when(_micros_of_day(b) > _micros_of_day(a), 1).otherwise(0)


def calendar_days(later, earlier) -> Column:
    """Number of date changes from ``earlier`` to ``later`` (calendar-day recency)."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier))).cast("long")


__all__ = ["TIME_PATTERN", "parse_event_time", "time_text_ok", "elapsed_days", "calendar_days"]
