"""UTC calendar parts of timestamps, independent of the session time zone.

Spark renders ``hour()`` or ``to_date()`` in the session zone.  These helpers
work on microseconds since the epoch instead, so a job gives UTC answers
whatever zone the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_SECOND = 1_000_000
_US_MINUTE = 60 * _US_SECOND
_US_HOUR = 60 * _US_MINUTE
_US_DAY = 24 * _US_HOUR

# English day and month abbreviations of the legacy post-time text.
_DAY_NAMES = ["Thu", "Fri", "Sat", "Sun", "Mon", "Tue", "Wed"]  # 1970-01-01 was a Thursday
_MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

LEGACY_TIME_PATTERN = "MMM dd HH:mm:ss zzz yyyy"  # after the leading day name and space
STRIPPED_TIME_PATTERN = "MMMddHH:mm:sszzzyyyy"  # the same with every space removed

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c) -> Column:
    return F.unix_micros(_col(c))


def utc_day_number(c) -> Column:
    m = micros(c)
    return ((m - F.pmod(m, F.lit(_US_DAY))) / F.lit(_US_DAY)).cast("long")


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(c).cast("int"))


def utc_hour(c) -> Column:
    return (F.pmod(micros(c), F.lit(_US_DAY)) / F.lit(_US_HOUR)).cast("long").cast("int")


def utc_minute(c) -> Column:
    return (F.pmod(micros(c), F.lit(_US_HOUR)) / F.lit(_US_MINUTE)).cast("long").cast("int")


def utc_second(c) -> Column:
    return (F.pmod(micros(c), F.lit(_US_MINUTE)) / F.lit(_US_SECOND)).cast("long").cast("int")


def utc_hour_start(c) -> Column:
    """The timestamp truncated to its UTC hour."""
    m = micros(c)
    return F.timestamp_micros(m - F.pmod(m, F.lit(_US_HOUR)))


def utc_month(c) -> Column:
    return F.month(utc_date(c))


def utc_year(c) -> Column:
    return F.year(utc_date(c))


def legacy_time_text(c) -> Column:
    """Render like ``Sun Mar 01 00:25:36 UTC 2026`` (UTC, English names)."""
    c = _col(c)
    days = utc_day_number(c)
    d = utc_date(c)
    day_name = F.element_at(F.array(*[F.lit(x) for x in _DAY_NAMES]), (F.pmod(days, F.lit(7)) + 1).cast("int"))
    month_name = F.element_at(F.array(*[F.lit(x) for x in _MONTH_NAMES]), F.month(d))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    text = F.concat(
        day_name, F.lit(" "), month_name, F.lit(" "), two(F.dayofmonth(d)), F.lit(" "),
        two(utc_hour(c)), F.lit(":"), two(utc_minute(c)), F.lit(":"), two(utc_second(c)),
        F.lit(" UTC "), F.lpad(F.year(d).cast("string"), 4, "0"),
    )
    return F.when(c.isNotNull(), text)


_ANY_DAY = "(Mon|Tue|Wed|Thu|Fri|Sat|Sun)"


def parse_legacy_time(c) -> Column:
    """Inverse of :func:`legacy_time_text`; NULL when the text does not parse.

    Spark can format the day name ``EEE`` but not parse it, so it is only checked to be one.
    """
    return F.when(_col(c).rlike(f"^{_ANY_DAY} "), F.try_to_timestamp(F.substring(_col(c), 5, 1 << 20), F.lit(LEGACY_TIME_PATTERN)))


def parse_stripped_time(c) -> Column:
    """Parse the space-stripped form ``SunMar0102:47:07UTC2026``."""
    return F.when(_col(c).rlike(f"^{_ANY_DAY}"), F.try_to_timestamp(F.substring(_col(c), 4, 1 << 20), F.lit(STRIPPED_TIME_PATTERN)))
