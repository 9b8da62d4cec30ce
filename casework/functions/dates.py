"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_end(c: Column | str) -> Column:
    """Last day of the month of a date or timestamp."""
    return F.last_day(F.to_date(_col(c)))


def parse_short_dmy(c: Column | str) -> Column:
    """Parse ``d/m/yy`` text, where a two-digit year means 20yy.

    Returns NULL for text that does not parse, so callers can quarantine it.
    """
    t = F.trim(_col(c))
    parts = F.split(t, "/")
    ok = t.rlike(r"^\d{1,2}/\d{1,2}/\d{2}$")
    # try_to_date returns NULL for impossible days such as 31/2/20.
    text = F.concat_ws("-", (F.lit(2000) + F.element_at(parts, 3).cast("int")).cast("string"),
                       F.lpad(F.element_at(parts, 2), 2, "0"),
                       F.lpad(F.element_at(parts, 1), 2, "0"))
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def week_block(c: Column | str) -> Column:
    """Week number counting 7-day blocks from 1 January: days 1-7 are week 1."""
    return (F.floor((F.dayofyear(_col(c)) - 1) / 7) + 1).cast("int")


def parse_datetime_ntz(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into timestamp_ntz, NULL when it does not parse.

    Built from the text's fields, so the result never depends on the session
    time zone (no daylight-saving shifts).
    """
    pattern = r"^\s*(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\s*$"
    parts = [F.regexp_extract(_col(c), pattern, i).try_cast("int") for i in range(1, 7)]
    ok = _col(c).rlike(pattern)
    return F.when(ok, F.try_make_timestamp_ntz(*parts))


def hour_start_ntz(c: Column | str) -> Column:
    """Start of the hour of a timestamp_ntz, computed from its fields."""
    t = _col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def monday_of(c: Column | str) -> Column:
    """The Monday on or before a date or timestamp's calendar day."""
    d = F.to_date(_col(c))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
