"""Column functions for the service's wall-clock time strings.

The service returns local wall-clock times such as ``2017-03-26T02:00`` with
no offset.  They are kept as ``timestamp_ntz`` so that no session time zone
ever shifts them (a daylight-saving gap would otherwise move or drop hours).
Anything that is not exactly that shape and a real date-time becomes null,
never an error, even with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"
DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_hour(time: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm`` text → ``timestamp_ntz``; anything else → null.

    The length test guards against Java's ``$`` matching before a final line
    break; ``try_cast`` rejects impossible dates, hour 24 and minute 60.
    """
    t = _col(time)
    shaped = (F.length(t) == 16) & t.rlike(HOUR_SHAPE)
    return F.when(shaped, t.try_cast("timestamp_ntz"))


def parse_hour_as_utc(time: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm`` text → the UTC instant with those calendar fields; anything else → null.

    The same as ``wall_clock_as_utc(parse_hour(time))``, but the text is parsed only once.
    """
    t = _col(time)
    shaped = (F.length(t) == 16) & t.rlike(HOUR_SHAPE)
    return F.when(shaped, F.concat(t, F.lit(":00Z")).try_cast("timestamp"))


def parse_day(day: Column | str) -> Column:
    """``yyyy-MM-dd`` text → ``date``; anything else → null."""
    d = _col(day)
    shaped = (F.length(d) == 10) & d.rlike(DAY_SHAPE)
    return F.when(shaped, d.try_cast("date"))


def observation_date(observed_at: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return _col(observed_at).cast("date")


def wall_clock_epoch_micros(observed_at: Column | str) -> Column:
    """Microseconds since 1970-01-01T00:00 of a wall-clock time read as UTC.

    Computed from the calendar fields, so it does not depend on the session
    time zone.
    """
    ts = _col(observed_at)
    seconds = (
        F.unix_date(ts.cast("date")).cast("long") * 86400
        + F.hour(ts).cast("long") * 3600
        + F.minute(ts).cast("long") * 60
    )
    return seconds * 1_000_000


def wall_clock_as_utc(observed_at: Column | str) -> Column:
    """A wall-clock time as the UTC instant with the same calendar fields."""
    return F.timestamp_micros(wall_clock_epoch_micros(observed_at))


def calendar_month(date: Column | str) -> Column:
    """Unpadded month text, ``'1'`` to ``'12'``."""
    return F.date_format(_col(date), "M")


def calendar_year(date: Column | str) -> Column:
    """Four-digit year text."""
    return F.date_format(_col(date), "yyyy")
