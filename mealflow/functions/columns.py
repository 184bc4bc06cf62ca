"""Column expressions for days, months, names and durations.

All of them are built-in Spark expressions (JVM side, inside whole-stage
code generation) except :func:`normal_dish_name`, which needs Unicode
normalisation and runs as a vectorised pandas UDF.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def to_day(day) -> Column:
    """A date literal for ``day``; ``None`` means the current date of the session."""
    if day is None:
        return F.current_date()
    if isinstance(day, Column):
        return day.cast("date")
    if isinstance(day, dt.datetime):
        day = day.date()
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(day)


def wall_clock(value: dt.datetime | None) -> Column:
    """A TIMESTAMP_NTZ literal for a naive datetime (NULL for ``None``).

    Built from its ISO text, so no time zone is applied on the way.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def on_day(ts: str | Column, day) -> Column:
    """``ts`` falls on calendar date ``day``, as a half-open time range.

    Written as a range rather than ``to_date(ts) = day`` so that Parquet
    min/max statistics can skip row groups of other days.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    start = to_day(day)
    return (ts >= start.cast("timestamp_ntz")) & (ts < F.date_add(start, 1).cast("timestamp_ntz"))


def calendar_day(ts: str | Column) -> Column:
    """The calendar date of a wall-clock timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def month_of(ts: str | Column) -> Column:
    """The calendar month of a timestamp, written ``YYYY-MM``."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; NULL when either part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL, and no trimming or case
    change is applied.
    """
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hours from ``start`` to ``end`` as a double."""
    return (seconds_between(start, end) / F.lit(3600.0)).cast("double")


_SPACES = re.compile(r"\s+")


def _clean(name):
    return _SPACES.sub(" ", unicodedata.normalize("NFC", name)).strip()


@F.pandas_udf(T.StringType())
def clean_dish_name(names: pd.Series) -> pd.Series:
    """A dish name in Unicode NFC, white space runs collapsed to one space and trimmed. NULL stays NULL."""
    return names.map(_clean, na_action="ignore")


@F.pandas_udf(T.StringType())
def normal_dish_name(names: pd.Series) -> pd.Series:
    """Normal form of a dish name: Unicode NFC, white space runs collapsed to
    one space and trimmed, then lower-cased. NULL stays NULL."""
    return names.map(lambda name: _clean(name).lower(), na_action="ignore")
