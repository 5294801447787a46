"""Lenient parsing expressions for text typed by hand in raw feeds.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; a value that does not parse becomes NULL instead of failing
the job (ANSI mode would otherwise raise on a bad cast).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional minus sign, digits, optional fraction.  \z is the very end;
# $ would also match before a final line break.
NUMERAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# An ISO calendar date written as YYYY-MM-DD and nothing else.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_numeral(c: Column) -> Column:
    """True when the whole text is a plain decimal numeral (NULL stays NULL)."""
    return c.rlike(NUMERAL_PATTERN)


def numeral(c: Column) -> Column:
    """The value of a plain decimal numeral as a double, otherwise NULL.

    ``NA``, ``70F``, ``calm``, empty text and NULL all give NULL.
    """
    return F.when(is_numeral(c), c.cast("double"))


def iso_date(c: Column) -> Column:
    """The date of a whole ``YYYY-MM-DD`` text that names a real day, else NULL."""
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def lenient_double(c: Column) -> Column:
    """Parse text that may hold a number; anything else becomes NULL.

    Used for columns that arrive as text from CSV files, where the numeral
    rule above applies after trimming blanks.
    """
    t = F.trim(c.cast("string"))
    return F.when(t.rlike(r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"),
                  t.cast("double"))


def lenient_int(c: Column) -> Column:
    """Parse an integral number held as text or as a double; else NULL.

    ``21.0`` gives 21 (through a double), ``21.5`` gives NULL.
    """
    d = lenient_double(c)
    return F.when(d == F.floor(d), d.cast("long")).cast("int")
