"""Column expressions for raw ``yyyy-MM-dd HH:mm:ss`` time text.

Collectors write hour ``24`` for the first hour of the next day while keeping
the old date, so hour and day are read from the text itself; only hours 00 to
23 give a timestamp. Everything here is a built-in expression and stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Shape of a stamp whose hour may be 00 to 24.
STAMP_0_24 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-4]):[0-5][0-9]:[0-5][0-9]$"
# Shape of a stamp whose hour is 00 to 23.
STAMP_0_23 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_stamp_0_24(text) -> Column:
    """True when the text is a stamp with hour 00 to 24 (date digits not checked)."""
    return F.coalesce(_col(text).rlike(STAMP_0_24), F.lit(False))


def is_calendar_stamp_0_24(text) -> Column:
    """A stamp with hour 00 to 24 whose date is a real calendar date."""
    t = _col(text)
    return is_stamp_0_24(t) & F.try_to_timestamp(F.substring(t, 1, 10), F.lit("yyyy-MM-dd")).isNotNull()


def stamp_hour(text) -> Column:
    """The two hour digits as an int, 24 kept; null unless the stamp is valid."""
    t = _col(text)
    return F.when(is_stamp_0_24(t), F.substring(t, 12, 2).cast("int"))


def stamp_day(text) -> Column:
    """The date written in the first ten characters, so hour 24 stays on its date."""
    t = _col(text)
    return F.when(is_stamp_0_24(t), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def stamp_ts(text) -> Column:
    """UTC timestamp of a stamp with hour 00 to 23; null for hour 24 and junk."""
    t = _col(text)
    return F.when(F.coalesce(t.rlike(STAMP_0_23), F.lit(False)), F.try_to_timestamp(t, F.lit(TIME_FORMAT)))


def stamp_ts_0_24(text) -> Column:
    """UTC timestamp of a stamp with hour 00 to 24, where hour 24 is the first hour of the next day; null for junk."""
    t = _col(text)
    day = F.try_to_timestamp(F.substring(t, 1, 10), F.lit("yyyy-MM-dd")).cast("long")
    hours, minutes, seconds = (F.substring(t, at, 2).try_cast("int") for at in (12, 15, 18))
    return F.when(is_stamp_0_24(t), F.timestamp_seconds(day + hours * 3600 + minutes * 60 + seconds))


def clock_label(ts) -> Column:
    """``h:mm a.m.`` or ``h:mm p.m.`` with h from 1 to 12."""
    t = _col(ts)
    h = F.hour(t)
    h12 = F.when(h % 12 == 0, F.lit(12)).otherwise(h % 12)
    return F.when(
        t.isNotNull(),
        F.format_string("%d:%02d %s", h12, F.minute(t), F.when(h < 12, F.lit("a.m.")).otherwise(F.lit("p.m."))),
    )
