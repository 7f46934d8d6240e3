"""String cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points: tab, line feed, vertical tab, form feed, carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space (U+2000-U+200A),
# line separator, paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode_space(col: Column) -> Column:
    """Remove Unicode white space from both ends; inner white space stays.

    Spark's plain ``trim`` removes only the ASCII space, so the character set is explicit.
    """
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def blank_to_null(col: Column) -> Column:
    """Empty text becomes NULL."""
    return F.nullif(col, F.lit(""))


def join_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space (a NULL part counts as empty), stripped of
    outer white space; an empty result is NULL."""
    joined = F.concat_ws(" ", F.coalesce(first, F.lit("")), F.coalesce(last, F.lit("")))
    return blank_to_null(strip_unicode_space(joined))


def composite_key(left: Column, right: Column, sep: str = "::") -> Column:
    """``left + sep + right``; NULL when either part is NULL (``concat`` keeps the NULL)."""
    return F.concat(left, F.lit(sep), right)
