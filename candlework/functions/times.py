"""Trade-time parsing and UTC calendar helpers.

All helpers are independent of the session time zone: trade times are UTC
wall-clock text, and dates and times of day are taken from epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a trade time: date, space, time, and 1 to 3 fraction digits.
TRADE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,3}$"
# Format used to print a trade time.
TRADE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trade_time(text: Column | str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss.SSS` (1-3 fraction digits) as a UTC instant.

    Anything else (null, empty, no fraction, 6 digits, a `T` separator,
    day-first text, an impossible date) gives null; parsing never fails.
    """
    text = _col(text)
    # Once the shape is checked, Spark's own string-to-timestamp cast (about
    # twice as fast as a pattern formatter) reads the text; the Z suffix
    # makes it UTC whatever the session zone, and an impossible date or time
    # gives null.
    parsed = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(TRADE_TIME_PATTERN), parsed)


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_micros_of_day(ts: Column | str) -> Column:
    """Microseconds since UTC midnight."""
    return F.pmod(epoch_micros(ts), F.lit(MICROS_PER_DAY))


def utc_midnight(date: Column | str) -> Column:
    """The instant at which a date starts in UTC."""
    return F.timestamp_seconds(F.unix_date(_col(date)).cast("bigint") * F.lit(86_400))


def floor_micros(ts: Column | str, width_micros: int) -> Column:
    """Start of the epoch-aligned bucket of the given width, as epoch micros."""
    m = epoch_micros(ts)
    return m - F.pmod(m, F.lit(width_micros))


def utc_wall_clock(ts: Column | str) -> Column:
    """An instant as a zone-free timestamp holding its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", epoch_micros(ts), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def format_utc(ts: Column | str, fmt: str = TRADE_TIME_FORMAT) -> Column:
    """Print an instant as UTC wall-clock text, whatever the session zone."""
    return F.date_format(utc_wall_clock(ts), fmt)
