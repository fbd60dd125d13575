"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def parse_event_date(col: Column | str) -> Column:
    """The date in a yyyyMMdd text; NULL when the text is not such a date."""
    return F.try_to_date(F.col(col) if isinstance(col, str) else col, "yyyyMMdd")


def shard_date(suffix: Column | str) -> Column:
    """Date of a shard: the last eight characters of its suffix, NULL when they are no date."""
    c = F.col(suffix) if isinstance(suffix, str) else suffix
    return F.when(F.right(c, F.lit(8)).rlike("^[0-9]{8}$"), parse_event_date(F.right(c, F.lit(8))))


def day_start_micros(date: Column, hours_offset: int = 0) -> Column:
    """Epoch microseconds of midnight UTC of a date, plus a whole number of hours."""
    return F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY) + F.lit(hours_offset * MICROS_PER_HOUR)


def refresh_cutoff(high_water: dt.date | None, as_of: dt.date, lookback_days: int = 2) -> dt.date:
    """Earlier of a table's newest partition and the run date minus the look-back."""
    floor = as_of - dt.timedelta(days=lookback_days)
    return floor if high_water is None else min(high_water, floor)
