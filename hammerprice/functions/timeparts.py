"""Time helpers. All parts are taken in UTC (see ``hammerprice.session.use_utc``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column | str) -> Column:
    """The timestamp at the start of the UTC hour holding ``ts``."""
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def maturity_cutoff(as_of: dt.datetime, min_age_hours: int) -> dt.datetime:
    """Exclusive upper bound on first-seen time for listings at least ``min_age_hours`` old.

    Age counts hour boundaries crossed, so both sides are truncated to the hour:
    a listing first seen at 00:59 is as old as one seen at 00:00. Returning a
    bound lets the filter be a bare column comparison that reaches the scan.
    """
    as_of_utc = as_of.astimezone(dt.timezone.utc) if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    hour = as_of_utc.replace(minute=0, second=0, microsecond=0)
    return hour - dt.timedelta(hours=min_age_hours) + dt.timedelta(hours=1)


def weekday_of(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Day of week of a date given by parts, Monday = 0 through Sunday = 6."""
    return F.weekday(F.make_date(year, month, day))


def date_of(year: Column | str, month: Column | str, day: Column | str) -> Column:
    return F.make_date(year, month, day)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed hours between two timestamps, as a double."""
    later_c = F.col(later) if isinstance(later, str) else later
    earlier_c = F.col(earlier) if isinstance(earlier, str) else earlier
    micros = F.unix_micros(later_c) - F.unix_micros(earlier_c)
    return micros.cast("double") / F.lit(3.6e9)
