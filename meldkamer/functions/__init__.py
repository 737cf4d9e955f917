"""Column expressions shared by the jobs; all are built-in Spark functions."""

from meldkamer.functions.lists import (
    join_lines,
    join_names,
    list_from_json,
    list_to_json,
    unpack_samples,
)
from meldkamer.functions.text import detail_lines, search_matches, strip_text
from meldkamer.functions.timeparse import (
    day_of,
    hour_label,
    long_date,
    parse_dayfirst_timestamp,
    parse_run_date,
)
from meldkamer.functions.trend import trend_label

__all__ = [
    "day_of",
    "detail_lines",
    "hour_label",
    "join_lines",
    "join_names",
    "list_from_json",
    "list_to_json",
    "long_date",
    "parse_dayfirst_timestamp",
    "parse_run_date",
    "search_matches",
    "strip_text",
    "trend_label",
    "unpack_samples",
]
