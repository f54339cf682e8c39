"""Fetch periods as time-range filters over observations.

A period is a pair of inclusive epoch-millisecond bounds computed once from
an explicit ``as_of`` (a wall-clock time in the business zone), never from
the host clock.  The bounds become literals in a filter on the raw
``create_time`` column, so Parquet row groups outside them are skipped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbook.functions import timecols
from peerbook.functions.timecols import BUSINESS_ZONE

DEFAULT_MAX_DAYS = 30
_ONE_MS = _dt.timedelta(milliseconds=1)


def time_range_filter(df: DataFrame, start_ms: int | None = None, end_ms: int | None = None,
                      time_col: str = "create_time") -> DataFrame:
    """Rows with a non-NULL time within the inclusive bounds; either bound may be absent."""
    cond = F.col(time_col).isNotNull()
    if start_ms is not None:
        cond = cond & (F.col(time_col) >= F.lit(int(start_ms)))
    if end_ms is not None:
        cond = cond & (F.col(time_col) <= F.lit(int(end_ms)))
    return df.where(cond)


def _ms(local: _dt.datetime, zone: str) -> int:
    return timecols.local_to_epoch_ms(local, zone)


def _end_of_day(d: _dt.date) -> _dt.datetime:
    return timecols.day_start(d + _dt.timedelta(days=1)) - _ONE_MS


def bounds_today(as_of, zone: str = BUSINESS_ZONE) -> tuple[int, int]:
    """``latest``: the whole local day of ``as_of``."""
    d = timecols.parse_local(as_of, zone).date()
    return _ms(timecols.day_start(d), zone), _ms(_end_of_day(d), zone)


def bounds_week_to_date(as_of, zone: str = BUSINESS_ZONE) -> tuple[int, int]:
    """``latest_week``: Monday 00:00 of ``as_of``'s week up to ``as_of``."""
    t = timecols.parse_local(as_of, zone)
    return _ms(timecols.day_start(timecols.week_start(t.date())), zone), _ms(t, zone)


def bounds_month_to_date(as_of, zone: str = BUSINESS_ZONE) -> tuple[int, int]:
    """``latest_month``: the 1st of ``as_of``'s month up to ``as_of``."""
    t = timecols.parse_local(as_of, zone)
    return _ms(timecols.day_start(timecols.month_start(t.date())), zone), _ms(t, zone)


def bounds_yesterday(as_of, zone: str = BUSINESS_ZONE) -> tuple[int, int]:
    """``yesterday``: the whole local day before ``as_of``'s date."""
    d = timecols.parse_local(as_of, zone).date() - _dt.timedelta(days=1)
    return _ms(timecols.day_start(d), zone), _ms(_end_of_day(d), zone)


def bounds_prev_week(as_of, zone: str = BUSINESS_ZONE) -> tuple[int, int]:
    """``prev_week``: the Monday-to-Sunday week before ``as_of``'s week."""
    monday = timecols.week_start(timecols.parse_local(as_of, zone).date())
    start = timecols.day_start(monday - _dt.timedelta(days=7))
    return _ms(start, zone), _ms(timecols.day_start(monday), zone) - 1


def bounds_prev_month(as_of, zone: str = BUSINESS_ZONE) -> tuple[int, int]:
    """``prev_month``: the whole calendar month before ``as_of``'s month."""
    d = timecols.parse_local(as_of, zone).date()
    start = timecols.day_start(timecols.previous_month_start(d))
    return _ms(start, zone), _ms(timecols.day_start(timecols.month_start(d)), zone) - 1


def bounds_custom(start_date, end_date, max_days: int = DEFAULT_MAX_DAYS,
                  zone: str = BUSINESS_ZONE) -> tuple[int, int]:
    """``custom``: whole local days from ``start_date`` to ``end_date``.

    Fails on a malformed date, a reversed range, or a span over ``max_days``
    days (so ``max_days + 1`` calendar days are allowed).
    """
    s, e = timecols.parse_date(start_date), timecols.parse_date(end_date)
    if e < s:
        raise ValueError(f"end date {e} is before start date {s}")
    if (e - s).days > max_days:
        raise ValueError(f"range {s}..{e} spans more than {max_days} days")
    return _ms(timecols.day_start(s), zone), _ms(_end_of_day(e), zone)


MODES = {
    "latest": bounds_today,
    "latest_week": bounds_week_to_date,
    "latest_month": bounds_month_to_date,
    "yesterday": bounds_yesterday,
    "prev_week": bounds_prev_week,
    "prev_month": bounds_prev_month,
}
DEFAULT_MODE = "latest_month"


def period_bounds(mode: str = DEFAULT_MODE, as_of=None, start_date=None, end_date=None,
                  max_days: int = DEFAULT_MAX_DAYS, zone: str = BUSINESS_ZONE) -> tuple[int, int]:
    """Bounds of a fetch mode; mode names are case-insensitive, unknown modes fail."""
    m = (mode or DEFAULT_MODE).lower()
    if m == "custom":
        return bounds_custom(start_date, end_date, max_days, zone)
    if m not in MODES:
        raise ValueError(f"unknown fetch mode {mode!r}")
    if as_of is None:
        raise ValueError(f"fetch mode {mode!r} needs as_of")
    return MODES[m](as_of, zone)


def period_filter(df: DataFrame, mode: str = DEFAULT_MODE, as_of=None, start_date=None,
                  end_date=None, max_days: int = DEFAULT_MAX_DAYS,
                  zone: str = BUSINESS_ZONE) -> DataFrame:
    """Observations created within a fetch mode's period."""
    lo, hi = period_bounds(mode, as_of, start_date, end_date, max_days, zone)
    return time_range_filter(df, lo, hi)
