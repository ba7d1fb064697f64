"""Strict parsing of the zone-less incident date text.

Incident dates are text in the layout ``yyyy-MM-dd'T'HH:mm:ss.SSS``.  A date
is usable only when the whole text has exactly that shape and is a real
calendar time; other layouts (no milliseconds, a ``Z`` suffix, a space
separator, US layout) give NULL.  The shape test is a regular expression and
the calendar test is Spark's strict datetime parser, both JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INCIDENT_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
INCIDENT_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
WINDOW_BOUND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
WINDOW_BOUND_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(text: Column | str, fmt: str = INCIDENT_DATE_FORMAT,
                     shape: str = INCIDENT_DATE_SHAPE) -> Column:
    """Timestamp of text that wholly matches ``fmt``, else NULL (UTC session).

    For the incident layout, a text of the right shape is cast directly (a fast built-in
    parser, which checks the calendar and the clock) instead of going through a datetime
    formatter.
    """
    t = _col(text)
    if fmt == INCIDENT_DATE_FORMAT and shape == INCIDENT_DATE_SHAPE:
        # Year 0000 is not a year of the era.
        return F.when(t.rlike(shape) & (F.substring(t, 1, 4) != F.lit("0000")), t.try_cast("timestamp"))
    return F.when(t.rlike(shape), F.try_to_timestamp(t, F.lit(fmt)))


def _valid_clock(t: Column) -> Column:
    # Year 0000 is not a year of the era (the formatter rejects it too).
    return ((F.substring(t, 1, 4) != F.lit("0000")) & (F.substring(t, 12, 2).try_cast("int") < 24)
            & (F.substring(t, 15, 2).try_cast("int") < 60)
            & (F.substring(t, 18, 2).try_cast("int") < 60))


def strict_day(text: Column | str) -> Column:
    """Calendar date of a strictly valid incident date text, else NULL.

    Equivalent to taking the date of ``strict_timestamp`` but cheaper per row
    on the large incident table: after the shape test, the date part is a
    plain (calendar-checked) cast and the clock fields are range checks.
    """
    t = _col(text)
    return F.when(t.rlike(INCIDENT_DATE_SHAPE) & _valid_clock(t),
                  F.substring(t, 1, 10).try_cast("date"))


def strict_hour(text: Column | str) -> Column:
    """Hour field (0-23) of a strictly valid incident date text, else NULL."""
    t = _col(text)
    return F.when(strict_day(t).isNotNull(), F.substring(t, 12, 2).cast("int"))


def observation_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """Date of an observation row, NULL when the parts are not a real date."""
    return F.to_date(F.try_make_timestamp_ntz(F.col(year).cast("int"), F.col(month).cast("int"),
                                              F.col(day).cast("int"), F.lit(0), F.lit(0),
                                              F.lit(0).cast("decimal(16,6)")))
