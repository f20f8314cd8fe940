"""Time columns: strict parsing, elapsed days, calendar encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c) -> Column:
    """'YYYY-MM-DD HH:MM:SS' to a zone-less timestamp; anything else is null."""
    s = _col(c)
    return F.when(s.rlike(TIME_PATTERN), s.try_cast("timestamp_ntz"))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-less timestamps)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def whole_days_between(start, end) -> Column:
    """Completed 24-hour periods from ``start`` to ``end``, at least 0; null when either is null."""
    secs = seconds_between(start, end)
    return F.when(secs.isNotNull(), F.greatest(F.floor(secs / 86400), F.lit(0))).cast("bigint")


def calendar_columns(ts) -> dict[str, Column]:
    """year, is_weekend, and sin/cos of month (period 12), weekday (Monday 0, period 7), hour (24)."""
    t = _col(ts)
    month = F.month(t).cast("double")
    dow = F.weekday(t).cast("double")
    hour = F.hour(t).cast("double")
    two_pi = 2 * math.pi
    return {
        "year": F.year(t).cast("int"),
        "is_weekend": (F.weekday(t) >= 5).cast("int"),
        "month_sin": F.sin(month * (two_pi / 12)),
        "month_cos": F.cos(month * (two_pi / 12)),
        "dow_sin": F.sin(dow * (two_pi / 7)),
        "dow_cos": F.cos(dow * (two_pi / 7)),
        "hour_sin": F.sin(hour * (two_pi / 24)),
        "hour_cos": F.cos(hour * (two_pi / 24)),
    }


def haversine_km(lat1, lon1, lat2, lon2, radius: float = 6371.0) -> Column:
    """Great-circle distance in km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * radius * F.asin(F.sqrt(a))
