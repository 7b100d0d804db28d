"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: ASCII tab to carriage return, space, next
# line, no-break space, ogham space, the en-quad to hair spaces, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic
# space. Plain \s and trim() would miss the wide ones; an explicit class is also
# much cheaper than Java's (?U) Unicode mode.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
_WS_RUN = r"[\s\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def collapse(col: Column) -> Column:
    """Turn every run of Unicode white space into one space, then trim."""
    return F.btrim(F.regexp_replace(col, _WS_RUN, " "), F.lit(" "))


def is_all_caps(col: Column) -> Column:
    """True when the text has cased letters and all of them are capitals."""
    return (F.upper(col) == col) & (F.lower(col) != col)


def unify_dashes(col: Column) -> Column:
    """Turn en and em dashes into a plain hyphen."""
    return F.translate(col, "–—", "--")
