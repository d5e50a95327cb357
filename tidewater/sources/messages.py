"""Decode message payloads into typed rows.

A payload holds JSON objects separated by newlines; empty lines are ignored.
Every other line must be exactly ``{"id": <integer 0..2^64-1>, "name": <string>}``
(members in either order, any JSON whitespace).  One bad line makes the whole
message broken: it yields no rows and is counted as a reject.

Validation is a strict pattern over the text, so types are never coerced (a
quoted id, a fraction or an extra member all fail).  Everything runs in the JVM
with higher-order array functions: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ID = "18446744073709551615"  # 2^64 - 1, the largest unsigned 64-bit id

_WS = r"[ \t\r\n]*"
# The possessive loop (*+) keeps no stack, so names may be of any length.
_STRING = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_INT = r"(?:0|[1-9][0-9]*)"
_ID = f'"id"{_WS}:{_WS}{_INT}'
_NAME = f'"name"{_WS}:{_WS}{_STRING}'
# \A and \z anchor at the very ends of the line in both Java and RE2 (``$`` in Java also
# matches before a trailing line terminator).
LINE_PATTERN = f"\\A{_WS}\\{{{_WS}(?:{_ID}{_WS},{_WS}{_NAME}|{_NAME}{_WS},{_WS}{_ID}){_WS}\\}}{_WS}\\z"
_ID_VALUE = f'"id"{_WS}:{_WS}([0-9]+)'


def payload_lines(value: Column) -> Column:
    """Non-empty lines of a payload, in order."""
    return F.filter(F.split(value, "\n", -1), lambda line: line != F.lit(""))


def line_id(line: Column) -> Column:
    return F.regexp_extract(line, _ID_VALUE, 1)


def valid_line(line: Column) -> Column:
    digits = line_id(line)
    in_range = (F.length(digits) < 20) | ((F.length(digits) == 20) & (digits <= F.lit(MAX_ID)))
    return line.rlike(LINE_PATTERN) & in_range


def decode(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``lines`` (non-empty lines) and ``broken`` (any line invalid) to each message."""
    lines = payload_lines(F.col(value))
    return messages.withColumn("lines", lines).withColumn(
        "broken", ~F.forall("lines", lambda line: valid_line(line)))


def decoded_rows(decoded: DataFrame, keep: list[str]) -> DataFrame:
    """One row per line of each unbroken message: ``keep`` columns, ``line_index``, ``id``, ``name``."""
    rows = decoded.where(~F.col("broken")).select(*keep, F.posexplode("lines").alias("line_index", "_line"))
    return rows.select(
        *keep, F.col("line_index").cast("int").alias("line_index"),
        line_id(F.col("_line")).cast("decimal(20,0)").alias("id"),
        F.get_json_object("_line", "$.name").alias("name"))


def count_rejects(decoded: DataFrame, max_broken: int) -> int:
    """Number of broken messages; raises when it exceeds ``max_broken``.

    Used per micro-batch: a batch with too many broken messages fails as a whole,
    so nothing of it is committed and the stream can be fixed and resumed.
    """
    broken = decoded.where("broken").count()
    if broken > max_broken:
        raise ValueError(f"{broken} broken messages exceed the allowed {max_broken}")
    return broken
