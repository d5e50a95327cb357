"""Scalar column expressions.  All run inside the JVM; none is a Python UDF.

Time arithmetic is done on microseconds since the epoch, so results never depend
on the session time zone unless a function says so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}

# Text layout of window labels in the flagship job: minutes, no seconds.
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 UTC."""
    return F.unix_micros(_col(ts))


def from_micros(micros) -> Column:
    return F.timestamp_micros(_col(micros))


def floor_micros(micros, width: int, offset: int = 0) -> Column:
    """Largest ``offset + k * width`` not above ``micros`` (exact integer arithmetic)."""
    m = _col(micros)
    return m - F.pmod(m - F.lit(offset), F.lit(width))


def floor_time(ts, width: int, offset: int = 0) -> Column:
    """Start of the aligned interval of ``width`` microseconds holding ``ts``."""
    return from_micros(floor_micros(epoch_micros(ts), width, offset))


def utc_date(ts) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    m = epoch_micros(ts)
    days = ((m - F.pmod(m, F.lit(MICROS["day"]))) / F.lit(MICROS["day"])).cast("int")
    return F.date_from_unix_date(days)


def format_ts(ts, fmt: str = MINUTE_FORMAT) -> Column:
    """Render ``ts`` as text in UTC with a Spark datetime pattern."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), fmt)


def parse_ts(text, fmt: str = MINUTE_FORMAT, lenient: bool = False) -> Column:
    """Epoch milliseconds of ``text`` read as a UTC wall time; the inverse of ``format_ts``.

    Malformed text raises under ANSI mode unless ``lenient`` asks for NULL instead.
    """
    local = F.try_to_timestamp(_col(text), F.lit(fmt)) if lenient else F.to_timestamp(_col(text), fmt)
    return F.unix_millis(F.from_utc_timestamp(local, F.current_timezone()))


def month_key(ts) -> Column:
    """``year * 100 + month`` of ``ts`` in UTC, such as 202403."""
    d = utc_date(ts)
    return F.year(d) * 100 + F.month(d)


def to_decimal(c, precision: int = 9, scale: int = 2) -> Column:
    """Fixed-point cast; rounds half up to ``scale`` digits."""
    return _col(c).cast(f"decimal({precision},{scale})")


def hash_bucket(c, buckets: int = 1000) -> Column:
    """Stable bucket of a key: the first 32 bits of its MD5, modulo ``buckets``.

    MD5 of the key's text is the same in every engine and every run, so samples
    taken with it are repeatable and can be checked from SQL elsewhere.
    """
    head = F.conv(F.substring(F.md5(_col(c).cast("string")), 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(buckets))
