"""Dates and months taken from date-time text exactly as it is written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingflow.functions._util import as_col

# English month names, January to December, as the output tables spell them.
MONTH_NAMES = [
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
]

# Layout of date-time text in the independent export, for example '01/15/2024 10:30:00 PM'.
US_DATETIME_LAYOUT = "MM/dd/yyyy hh:mm:ss a"

# A leading ISO date, alone or followed by 'T' or a space and a time (with or without offset).
_ISO_PREFIX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ].*)?$"


def iso_date(c: Column | str) -> Column:
    """The ISO date that starts the text, as written (offsets ignored); NULL if none or invalid."""
    prefix = F.regexp_extract(as_col(c), _ISO_PREFIX, 1)
    return F.nullif(prefix, F.lit("")).try_cast("date")


def written_date(c: Column | str, layout: str | None = None) -> Column:
    """Date of the text as written: a leading ISO date, else the optional second ``layout``."""
    c = as_col(c)
    date = iso_date(c)
    if layout is not None:
        date = F.coalesce(date, F.to_date(F.try_to_timestamp(c, F.lit(layout))))
    return date


def month_of(c: Column | str, layout: str | None = None) -> Column:
    """Month 1-12 of date-time text as written.

    A leading valid ISO date gives its month even when an offset follows
    (``'2024-01-31T23:30:00-05:00'`` is 1); other layouts give NULL unless ``layout`` reads them.
    Going through a date, not a timestamp, keeps the session time zone out of the result.
    """
    return F.month(written_date(c, layout))


def month_name(month: Column | str) -> Column:
    """Lower-case English name of a month number; NULL for NULL or out-of-range numbers."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    m = as_col(month)
    return F.when(m.between(1, 12), F.element_at(names, m.cast("int")))


def month_title(month: Column | str) -> Column:
    """Capitalised English name of a month number (``'January'``)."""
    return F.initcap(month_name(month))


def event_time(c: Column | str) -> Column:
    """Timestamp of ISO date-time text read as UTC when it carries no offset of its own."""
    c = as_col(c)
    has_zone = c.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
    return F.try_to_timestamp(F.when(has_zone, c).otherwise(F.concat(c, F.lit("Z"))))
