"""Date expressions: run parameters, masked parsing and audit stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(text: Column | str, mask: str) -> Column:
    """``text`` parsed with ``mask`` (e.g. 'dd/MM/yyyy'); null instead of an error when
    it does not parse, so bad values can be routed aside under ANSI mode."""
    return F.try_to_date(F.col(text) if isinstance(text, str) else text, mask)


def effective_date(arg: Column | str, mask: str = "dd/MM/yyyy", today: dt.date | Column | None = None) -> Column:
    """A load's effective-date argument: null or empty means the day of the load,
    anything else is parsed with ``mask`` (day-first by default: 01/10/2009 is 1 October)."""
    col = F.col(arg) if isinstance(arg, str) else arg
    day = F.current_date() if today is None else (today if isinstance(today, Column) else F.lit(today))
    return F.when(col.isNull() | (F.length(col) == 0), day).otherwise(F.to_date(col, mask))


def load_stamp(now: dt.datetime | dt.date | None = None, as_date: bool = True) -> Column:
    """Audit stamp of a load: today (or now), injectable for repeatable runs."""
    if now is None:
        return F.current_date() if as_date else F.current_timestamp()
    return F.lit(now).cast("date" if as_date else "timestamp")


def date_key(day: Column | str) -> Column:
    """A date as its yyyyMMdd text key."""
    return F.date_format(F.col(day) if isinstance(day, str) else day, "yyyyMMdd")
