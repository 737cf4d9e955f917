"""Text expressions: white-space stripping, detail lines and feed search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters that count as white space: every Unicode
# white-space character (no-break space, tab, newline, ...) plus the
# information separators U+001C to U+001F, which are also white space to the
# page collector.
_WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def strip_text(c: Column) -> Column:
    """Remove white space from both ends; inner characters stay as they are."""
    return F.btrim(c, F.lit(_WHITE_SPACE))


def detail_lines(details: Column) -> Column:
    """Split newline-joined detail text into lines; '' gives [], null stays null."""
    return F.when(details == "", F.array().cast("array<string>")).otherwise(
        F.split(details, "\n", -1)
    )


def _fold_ascii(c: Column) -> Column:
    return F.translate(c, _UPPER, _LOWER)


def search_matches(term: str | None, *cols: str) -> Column | None:
    """Predicate for a feed search term, or ``None`` when the term is empty.

    The term is a LIKE pattern wrapped in ``%``: ``%`` matches any run of
    characters (newlines included) and ``_`` exactly one, while a backslash is
    an ordinary character.  Case folds for ASCII letters only, so accented
    capitals still differ from their lower-case forms.  A null column never
    matches.
    """
    if term is None or term == "":
        return None
    pattern = "%" + term.translate(str.maketrans(_UPPER, _LOWER)).replace("\\", "\\\\") + "%"
    cond = None
    for name in cols or ("message", "details"):
        one = F.coalesce(_fold_ascii(F.col(name)).like(pattern), F.lit(False))
        cond = one if cond is None else (cond | one)
    return cond
