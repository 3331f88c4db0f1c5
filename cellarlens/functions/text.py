"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind: ASCII blanks and controls \t \n \v \f \r, the file, group,
# record and unit separators \x1c-\x1f, next-line \x85 and every Unicode space or
# line/paragraph separator (category Z).  The class reads the same in Java and RE2.
WHITESPACE_CLASS = r"[\s\pZ\x0b\x1c-\x1f\x85]"
OUTER_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; inner spaces stay."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, OUTER_WHITESPACE, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or only white space."""
    return F.length(strip_text(c)) == 0
