"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc


def at(day: str, clock: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD' and 'HH:MM[:SS]'."""
    parts = [int(p) for p in clock.split(":")]
    while len(parts) < 3:
        parts.append(0)
    y, m, d = (int(p) for p in day.split("-"))
    return dt.datetime(y, m, d, *parts, tzinfo=UTC)


def naive(t: dt.datetime) -> dt.datetime:
    return t.astimezone(UTC).replace(tzinfo=None)


def rows(df, *cols):
    """Sorted tuples of the given columns."""
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
