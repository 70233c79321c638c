"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(text: str | Column) -> Column:
    """Remove Unicode white space from both ends (``trim`` only removes spaces)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.btrim(col, F.lit(WHITESPACE))
