"""Expressions over rating values and event times.

Dates are computed from epoch seconds, so they are UTC dates whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_half_star(rating: Column | str) -> Column:
    """True for the rating scale in use: 0.5, 1.0, ..., 5.0."""
    r = _c(rating)
    return r.between(0.5, 5.0) & ((r * 2) == F.floor(r * 2))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def epoch_ts(seconds: int) -> Column:
    """A timestamp literal given in epoch seconds (UTC)."""
    return F.timestamp_seconds(F.lit(seconds))
