"""Date expressions: month boundaries and OFX date-time values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# OFX date-time: YYYYMMDD, optionally HH, MM, SS, fractional seconds and a
# bracketed offset in hours with an optional zone name, e.g.
# "20250316083015.000[+1:CET]".
OFX_DATETIME = (r"^(\d{8})(\d{2})?(\d{2})?(\d{2})?(?:\.\d+)?"
                r"(?:\[([+-]?\d+(?:\.\d+)?)(?::[^\]]*)?\])?$")


def month_end(col: Column | str) -> Column:
    """Last calendar day of the value's month."""
    return F.last_day(F.col(col) if isinstance(col, str) else col)


def month_start(col: Column | str) -> Column:
    """First calendar day of the value's month, as a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "MM")


def months_between_ends(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def ofx_date(text: Column) -> Column:
    """Calendar date in UTC of an OFX date-time text; NULL when it does not parse.

    Works on the date and seconds of the day directly, so the result does not
    depend on the session time zone.
    """
    t = F.trim(text)
    ok = t.rlike(OFX_DATETIME)
    day = F.try_to_date(F.regexp_extract(t, OFX_DATETIME, 1), "yyyyMMdd")

    def part(i: int) -> Column:
        v = F.regexp_extract(t, OFX_DATETIME, i)
        return F.when(v == "", F.lit(0)).otherwise(v.cast("int"))

    hh, mi, ss = part(2), part(3), part(4)
    offset = F.regexp_extract(t, OFX_DATETIME, 5)
    offset_s = F.when(offset == "", F.lit(0)).otherwise(
        F.round(offset.cast("double") * 3600).cast("int"))
    seconds = hh * 3600 + mi * 60 + ss - offset_s
    shift = F.floor(seconds / F.lit(86400)).cast("int")
    valid = ok & day.isNotNull() & (hh < 24) & (mi < 60) & (ss <= 60)
    return F.when(valid, F.date_add(day, shift))
