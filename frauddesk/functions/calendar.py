"""Calendar parts, month keys and boundary-counting time differences.

Times are zone-less timestamps, so none of these depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def calendar_parts(ts: Column | str, prefix: str = "txn_") -> list[Column]:
    """Year, month, day of month, day of week (Sunday 0), hour, minute and whole second."""
    t = _c(ts)
    return [
        F.year(t).alias(f"{prefix}year"),
        F.month(t).alias(f"{prefix}month"),
        F.dayofmonth(t).alias(f"{prefix}day_of_month"),
        (F.dayofweek(t) - 1).alias(f"{prefix}day_of_week"),
        F.hour(t).alias(f"{prefix}hour"),
        F.minute(t).alias(f"{prefix}minute"),
        F.second(t).alias(f"{prefix}second"),
    ]


def year_month(ts: Column | str) -> Column:
    """Unpadded month label such as ``2021_3``."""
    t = _c(ts)
    return F.concat_ws("_", F.year(t).cast("string"), F.month(t).cast("string"))


def month_index(ts: Column | str) -> Column:
    """``12 * year + month - 1``: consecutive integers for consecutive months."""
    t = _c(ts)
    return F.year(t) * 12 + F.month(t) - 1


def boundary_months(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed going from ``start`` to ``end``."""
    s, e = _c(start), _c(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("long")


def boundary_days(start: Column | str, end: Column | str) -> Column:
    """Midnights crossed going from ``start`` to ``end`` (calendar days between the dates)."""
    s, e = _c(start), _c(end)
    return F.datediff(F.to_date(e), F.to_date(s)).cast("long")


def boundary_hours(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed; 23:59 to 00:01 the next day is one hour."""
    s, e = _c(start), _c(end)
    return boundary_days(s, e) * 24 + (F.hour(e) - F.hour(s))


def boundary_minutes(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed; seconds are ignored."""
    s, e = _c(start), _c(end)
    return boundary_hours(s, e) * 60 + (F.minute(e) - F.minute(s))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 on the clock the time was written by."""
    t = _c(ts)
    minutes = (F.unix_date(F.to_date(t)).cast("long") * 24 + F.hour(t)) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
