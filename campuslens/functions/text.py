"""Text cleaning expressions for landed CSV fields.

All of them are native Spark column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field tokens that CSV readers of the landed files take as missing.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Unicode white space removed at both ends of a field, the characters Python's
# str.strip removes: \t \n \x0b \x0c \r, the separators \x1c-\x1f, space,
# next line \x85, no-break space \xa0, ogham space \u1680, the spaces
# \u2000-\u200a, line and paragraph separators \u2028 \u2029, narrow no-break
# space \u202f, medium mathematical space \u205f and ideographic space \u3000.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")

# A plain number: optional sign, digits with an optional point, optional exponent.
PLAIN_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer literal: optional sign and digits only.
INTEGER_RE = r"^[+-]?[0-9]+$"

# Survey tokens read as "not given" in French-formatted numbers.
FRENCH_NULL_TOKENS = ("ns", "nd", "nan", "n/a", "-", "")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str) -> Column:
    """NULL when the whole field is a missing token."""
    c = col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_missing(c: Column | str) -> Column:
    """True when the field is NULL or a missing token."""
    c = col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def strip(c: Column | str) -> Column:
    """Remove Unicode white space (tabs and no-break spaces included) at both ends."""
    return F.trim(col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Stripped text; empty or exactly 'nan' becomes NULL."""
    t = strip(c)
    return F.when(~t.isin("", "nan"), t)


def plain_number(c: Column | str) -> Column:
    """The stripped field read as a double when it is a plain number, else NULL."""
    t = strip(c)
    return F.when(t.rlike(PLAIN_NUMBER_RE), t.try_cast("double"))


def french_number(c: Column | str) -> Column:
    """A French-formatted number: '92,5' is 92.5, '1 970' is 1970, 'ns' and '-' are NULL."""
    t = F.lower(strip(c))
    return F.when(~t.isin(*FRENCH_NULL_TOKENS), plain_number(F.translate(t, ", ", ".")))


def truncate_to_int(x: Column) -> Column:
    """A double truncated toward zero as an int, NULL when it leaves the int range."""
    return F.when((x > -2147483649.0) & (x < 2147483648.0), x.cast("int"))


def prefix(c: Column | str, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substring(col(c), 1, n)
