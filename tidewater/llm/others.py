"""Columns that an operator doesn't use, kept out of its way."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def passing_others(*own: str) -> Callable:
    """For functions (docs, ...) -> DataFrame that use only the columns ``own``.

    All other columns travel packed in one, so they may have any name, those of the function's
    helper columns included.  They come back in their old order; columns that the function
    adds follow, and replace any of the same name.
    """
    def wrap(change: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(change)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            others = [c for c in docs.columns if c not in own]
            if not others:
                return change(docs, *args, **kwargs)
            mine = [c for c in docs.columns if c in own]
            out = change(docs.select(*mine, F.struct(*[F.col(f"`{c}`") for c in others]).alias("other_columns")), *args, **kwargs)
            added = [c for c in out.columns if c not in (*mine, "other_columns")]
            kept = [F.col(c) if c in mine else F.col("other_columns")[c].alias(c) for c in docs.columns if c not in added]
            return out.select(*kept, *added)
        return run
    return wrap
