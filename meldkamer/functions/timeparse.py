"""Time expressions over naive wall-clock values.

Incident times are written day first (``15-01-2025 08:05:09``), with one or
two digits for day, month, hour, minute and second, four for the year, and
any run of white space between date and time.  Parsing checks that shape with
a regular expression and then parses the value with a strict pattern, so
impossible values (31 April, 24:00:00) give null and no zone ever applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meldkamer.functions.text import strip_text

_DAYFIRST_TS = (
    r"(?U)^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
)

# Accepted start-date formats of a collector run, tried in this order:
# year-month-day, day-month-year, year/month/day, day/month/year.
_RUN_DATE_FORMATS = (
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z", (1, 2, 3)),
    (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z", (3, 2, 1)),
    (r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z", (1, 2, 3)),
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", (3, 2, 1)),
)


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).cast("int")


def _valid_ntz(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    # make_timestamp treats second 60 as the next minute and accepts year 0;
    # neither is a real time here.
    return F.when(
        (s < 60) & (y >= 1),
        F.try_make_timestamp_ntz(y, mo, d, h, mi, s),
    )


def parse_stripped_timestamp(text: Column) -> Column:
    """Day-first time text that is already stripped to ``timestamp_ntz``, else null.

    The shape check guards the pattern parser (which would accept, say, five
    year digits); the parser then rejects impossible dates and times.  Runs of
    white space are collapsed to the single space the pattern expects.  The
    session zone is UTC (see ``session.configure``), so the value keeps its
    wall-clock reading.
    """
    normalized = F.regexp_replace(text, r"(?U)\s+", " ")
    return F.when(
        text.rlike(_DAYFIRST_TS),
        F.try_to_timestamp(normalized, F.lit("d-M-yyyy H:m:s")).cast("timestamp_ntz"),
    )


def parse_dayfirst_timestamp(raw: Column) -> Column:
    """Day-first incident time text to ``timestamp_ntz``; blank or invalid gives null."""
    return parse_stripped_timestamp(strip_text(raw))


def parse_run_date(text: Column) -> Column:
    """A run's start-date argument to a date: the first matching format wins."""
    candidates = []
    for pattern, (yi, mi, di) in _RUN_DATE_FORMATS:
        ts = _valid_ntz(
            _part(text, pattern, yi),
            _part(text, pattern, mi),
            _part(text, pattern, di),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        )
        candidates.append(F.when(text.rlike(pattern), ts.cast("date")))
    return F.coalesce(*candidates)


def day_of(ts: Column) -> Column:
    """Calendar day of a naive timestamp."""
    return F.to_date(ts)


def hour_label(ts: Column) -> Column:
    """Clock hour as ``HH:00``."""
    return F.date_format(ts, "HH:00")


def long_date(ts: Column) -> Column:
    """English long date such as ``April 05, 2025``."""
    return F.date_format(ts, "MMMM dd, yyyy")
