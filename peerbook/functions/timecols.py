"""Time expressions in the business zone, independent of the session zone.

Orders carry their creation time as epoch milliseconds.  Everything the
business reports on (trade date, partitions, fetch periods) is in local
wall-clock time of one zone.  The default is UTC+7 as a fixed offset: the
business runs on Asia/Ho_Chi_Minh time, which has had no daylight saving for
decades, and a fixed offset keeps old epoch values (the tz database puts that
city at UTC+8 before 1975) on the same clock as new ones.  Any zone ID Spark
accepts may be passed instead.  All conversions go through ``TIMESTAMP_NTZ``
and ``convert_timezone`` so the Spark session's time zone never changes a
result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_ZONE = "+07:00"



def _ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def local_trade_time(ms: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """Wall-clock time in ``zone`` of epoch milliseconds, cut to whole seconds."""
    ms = _c(ms).cast("long")
    secs = ((ms - F.pmod(ms, F.lit(1000))) / F.lit(1000)).cast("long")
    utc_wall = F.timestamp_add("SECOND", secs, _ntz_epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def local_time_ms(ms: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """Wall-clock time in ``zone`` of epoch milliseconds, keeping milliseconds."""
    ms = _c(ms).cast("long")
    utc_wall = F.timestamp_add("MILLISECOND", ms, _ntz_epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def local_trade_date(ms: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """Calendar date in ``zone`` of epoch milliseconds."""
    return F.to_date(local_trade_time(ms, zone))


def date_key(d: Column | str) -> Column:
    """``yyyymmdd`` of a date as an int."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def partition_parts(d: Column | str) -> list[Column]:
    """``year``, ``month`` and ``day`` columns of a date."""
    d = _c(d)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]


def calendar_attributes(d: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date for the date dimension.

    ``day_of_week`` numbers Sunday 1 to Saturday 7; names are English and do
    not depend on the JVM locale; ``week_of_year`` is the ISO week.
    """
    d = _c(d)
    dow = F.dayofweek(d)
    day_names = F.array(*[F.lit(n) for n in (
        "Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")])
    month_names = F.array(*[F.lit(n) for n in (
        "January", "February", "March", "April", "May", "June", "July", "August",
        "September", "October", "November", "December")])
    return {
        "full_date": d,
        "date_key": date_key(d),
        "day_of_week": dow.cast("int"),
        "day_name": F.element_at(day_names, dow),
        "week_of_year": F.weekofyear(d).cast("int"),
        "month": F.month(d).cast("int"),
        "month_name": F.element_at(month_names, F.month(d)),
        "quarter": F.quarter(d).cast("int"),
        "year": F.year(d).cast("int"),
        "is_weekend": dow.isin(1, 7),
        "fiscal_year": F.year(d).cast("int"),
    }


def to_epoch_ms(local_ts: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """Epoch milliseconds of a wall-clock ``TIMESTAMP_NTZ`` read in ``zone``."""
    utc_wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), _c(local_ts).cast("timestamp_ntz"))
    return F.timestamp_diff("MILLISECOND", _ntz_epoch(), utc_wall)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole milliseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MILLISECOND", _c(start), _c(end))


def clamp(n: Column | str, lo, hi) -> Column:
    """Bound ``n`` to ``[lo, hi]``; NULL stays NULL."""
    n = _c(n)
    return F.when(n.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(lo), F.least(n, F.lit(hi))))


# ---------------------------------------------------------------------------
# Driver-side bound arithmetic.  Period bounds are a pair of scalars computed
# once per job from an ``as_of`` value; they become literals in the filter so
# the scan can prune row groups on ``create_time``.
# ---------------------------------------------------------------------------

def _zone_info(zone: str) -> _dt.tzinfo:
    """A ``tzinfo`` for a region ID or a fixed offset such as ``+07:00``."""
    text = zone.strip()
    for prefix in ("UTC", "GMT"):
        if text.startswith(prefix) and len(text) > len(prefix):
            text = text[len(prefix):]
    if text[:1] in "+-" and text[1:2].isdigit():
        sign = -1 if text[0] == "-" else 1
        hours, _, minutes = text[1:].partition(":")
        return _dt.timezone(sign * _dt.timedelta(hours=int(hours), minutes=int(minutes or 0)))
    from zoneinfo import ZoneInfo
    return ZoneInfo(zone)


def parse_local(value, zone: str = BUSINESS_ZONE) -> _dt.datetime:
    """A naive wall-clock ``datetime`` from text, a date or a datetime."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_zone_info(zone)).replace(tzinfo=None)
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S.%f",
                "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"):
        try:
            return _dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a local timestamp: {value!r}")


def parse_date(value) -> _dt.date:
    """A date from strict ``yyyy-MM-dd`` text (or a date)."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value)
    try:
        parsed = _dt.datetime.strptime(text, "%Y-%m-%d")
    except ValueError as exc:
        raise ValueError(f"malformed date {value!r}, expected yyyy-MM-dd") from exc
    if parsed.strftime("%Y-%m-%d") != text:
        raise ValueError(f"malformed date {value!r}, expected yyyy-MM-dd")
    return parsed.date()


def local_to_epoch_ms(local: _dt.datetime, zone: str = BUSINESS_ZONE) -> int:
    """Epoch milliseconds of a naive wall-clock time in ``zone``."""
    aware = local.replace(tzinfo=_zone_info(zone))
    delta = aware - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def day_start(d: _dt.date) -> _dt.datetime:
    return _dt.datetime(d.year, d.month, d.day)


def week_start(d: _dt.date) -> _dt.date:
    """The Monday on or before ``d``."""
    return d - _dt.timedelta(days=d.weekday())


def month_start(d: _dt.date) -> _dt.date:
    return _dt.date(d.year, d.month, 1)


def previous_month_start(d: _dt.date) -> _dt.date:
    first = month_start(d)
    prev_last = first - _dt.timedelta(days=1)
    return _dt.date(prev_last.year, prev_last.month, 1)
