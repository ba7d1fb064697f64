"""Text clean-up helpers for raw incident and form fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing whitespace, Unicode-aware (includes no-break and
# full-width spaces).
_EDGE_BLANKS = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
_INTEGER = r"^[+-]?[0-9]+\z"
# A plain decimal or exponent number such as 12.5, -3, .5 or 1e2.
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), _EDGE_BLANKS, "")


def is_blank(text: Column | str) -> Column:
    """True for NULL text or text with no non-blank character."""
    return F.coalesce(F.length(strip_blanks(text)) == 0, F.lit(True))


def clean_label(text: Column | str) -> Column:
    """Trimmed, upper-cased label; NULL when null or blank."""
    s = strip_blanks(text)
    return F.when(F.length(s) > 0, F.upper(s))


def parse_long(text: Column | str, trim: bool = True) -> Column:
    """Text as a 64-bit integer; NULL when null, empty, not an integer or out of range."""
    t = _col(text)
    whole = F.when(t.rlike(_INTEGER), t.try_cast("bigint"))
    if not trim:
        return whole
    # Few texts have blanks at their ends, and stripping costs more than the rest.
    s = strip_blanks(t)
    return whole.when(s.rlike(_INTEGER), s.try_cast("bigint"))


def parse_int(text: Column | str) -> Column:
    s = _col(text)
    return F.when(s.rlike(_INTEGER), s.try_cast("int"))


def parse_plain_number(text: Column | str) -> Column:
    """Trimmed text as a double when it is a plain decimal/exponent number."""
    s = strip_blanks(text)
    return F.when(s.rlike(_PLAIN_NUMBER), s.try_cast("double"))


def text_shape(text: Column | str) -> Column:
    """The text with every digit replaced by '9' and every letter by 'a'."""
    return F.regexp_replace(F.regexp_replace(_col(text), r"\p{Nd}", "9"), r"\p{L}", "a")


def hashed_id(column: str = "id") -> Column:
    """An id as a number for distinct-count sketches, which pass over empty text; null stays null."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))
