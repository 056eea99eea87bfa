"""Date column expressions for export text such as ``1/5/2020 0:00:00``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Midnight time suffix that the job export appends to every date.
MIDNIGHT_SUFFIX = " 0:00:00"

# Month/day/four-digit year, with one- or two-digit month and day.
MDY_TEXT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Export time of a row, e.g. 08/06/2017 16:28:42.
UPDATE_TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_midnight(c: Column | str, suffix: str = MIDNIGHT_SUFFIX) -> Column:
    """Remove the literal midnight suffix wherever it occurs."""
    return F.replace(_col(c), F.lit(suffix), F.lit(""))


def parse_mdy(c: Column | str, suffix: str = MIDNIGHT_SUFFIX) -> Column:
    """``M/d/yyyy`` text (midnight suffix removed) to a date; anything else NULL.

    Impossible dates (``2/30/2020``), two-digit years (``1/5/20``), ISO text and
    NULL all give NULL.
    """
    text = strip_midnight(c, suffix)
    return F.when(text.rlike(MDY_TEXT_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def mdy_unreadable(c: Column | str, suffix: str = MIDNIGHT_SUFFIX) -> Column:
    """True where the date text is present but :func:`parse_mdy` cannot read it."""
    return _col(c).isNotNull() & parse_mdy(c, suffix).isNull()


def parse_ymd(c: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date, NULL when unreadable."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def parse_update_time(c: Column | str, fmt: str = UPDATE_TIME_FORMAT) -> Column:
    """Export time text to a timestamp, NULL when unreadable."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date (not a timestamp)."""
    return F.trunc(_col(c), "month")


def in_date_range(c: Column | str, start: str, end: str) -> Column:
    """Half-open range test ``start <= d < end`` on ISO date strings."""
    d = _col(c)
    return (d >= F.to_date(F.lit(start))) & (d < F.to_date(F.lit(end)))
