"""Column expressions: time formatting, month keys, decimals, hashing."""

from tidewater.functions.scalars import (
    epoch_micros,
    floor_time,
    format_ts,
    from_micros,
    hash_bucket,
    month_key,
    parse_ts,
    to_decimal,
    utc_date,
)

__all__ = [
    "epoch_micros",
    "floor_time",
    "format_ts",
    "from_micros",
    "hash_bucket",
    "month_key",
    "parse_ts",
    "to_decimal",
    "utc_date",
]
