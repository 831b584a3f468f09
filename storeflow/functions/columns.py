"""Column expressions shared by the cleaning, join and report jobs.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a lenient integer cast accepts: optional blanks, a sign, digits,
# an optional fraction that is discarded, and trailing blanks.
LENIENT_INT_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"

# An address that is nothing but an unsigned integer or decimal number.
NUMERIC_TEXT_PATTERN = r"^[0-9]+(\.[0-9]+)?$"

# Address pieces are separated by a comma, a blank or a hyphen.
ADDRESS_SEPARATOR = r"[, -]"

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c) -> Column:
    """Integer value of text such as ``' 12.0 '``; NULL when not a 32-bit integer.

    This reproduces the permissive string-to-int cast that cleaning rules were
    written against, without relying on ANSI mode being off: the integer part
    is extracted by pattern and converted with ``try_cast``.
    """
    return F.regexp_extract(_col(c), LENIENT_INT_PATTERN, 1).try_cast("int")


def strict_int(c) -> Column:
    """Integer value of text that is only an optional sign and digits."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


def last_address_piece(address) -> Column:
    """The last piece of an address split at commas, blanks and hyphens."""
    return F.try_element_at(F.split(_col(address), ADDRESS_SEPARATOR), F.lit(-1))


def exact_iso_date(c) -> Column:
    """Date of text written exactly as a valid ``yyyy-MM-dd``, else NULL."""
    c = _col(c)
    return F.when(
        c.rlike(ISO_DATE_PATTERN), F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
    )


def full_name(first, last) -> Column:
    """First and last name joined by one blank, as given."""
    return F.concat_ws(" ", _col(first), _col(last))


def year_month(d) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(_col(d), "yyyy-MM")


def percent_of(amount, percent: str = "0.01") -> Column:
    """``amount`` times a percentage, computed in decimals and rounded half up to cents."""
    return F.round(_col(amount).cast("decimal(22,2)") * F.lit(percent).cast("decimal(4,2)"), 2)


def is_true(cond: Column) -> Column:
    """A predicate with NULL read as false, for turning filters into reject reasons."""
    return F.coalesce(cond, F.lit(False))
