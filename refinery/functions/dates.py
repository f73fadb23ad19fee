"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

# A full English month name, one space, a one- or two-digit day, a comma, a
# space and a four-digit year; try_to_date then rejects impossible days.
ENTRY_DATE_PATTERN = r"\A(" + "|".join(MONTH_NAMES) + r") [0-9]{1,2}, [0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_day_start(day: Column | str) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * F.lit(86400))


def month_name(month: Column | str) -> Column:
    """English month name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(month))


def month_label(month_start: Column | str) -> Column:
    """'March 2025'."""
    d = _col(month_start)
    return F.concat(month_name(F.month(d)), F.lit(" "), F.lpad(F.year(d).cast("string"), 4, "0"))


def short_month_label(month_start: Column | str) -> Column:
    """'Mar 25'."""
    d = _col(month_start)
    return F.concat(F.substring(month_name(F.month(d)), 1, 3), F.lit(" "),
                    F.lpad(F.pmod(F.year(d), F.lit(100)).cast("string"), 2, "0"))


def parse_entry_date(c: Column | str) -> Column:
    """Date of an entry date text such as 'June 3, 2025'; NULL when it does not parse."""
    c = _col(c)
    return F.when(c.rlike(ENTRY_DATE_PATTERN), F.try_to_date(c, "MMMM d, yyyy"))


def page_url(base: Column | str, month_start: Column | str) -> Column:
    """``base/year/month name`` in lower case, the address of a monthly page."""
    d = _col(month_start)
    return F.concat(_col(base), F.lit("/"), F.year(d).cast("string"), F.lit("/"),
                    F.lower(month_name(F.month(d))))


def entry_url(base: Column | str, month_start: Column | str, anchor: Column | str) -> Column:
    """The page address, '#' and the anchor."""
    return F.concat(page_url(base, month_start), F.lit("#"), _col(anchor))
