"""Strict text-to-type conversions for landed records and message keys.

Each parser returns NULL for NULL input and for text that does not convert;
callers tell the two apart with ``failed(raw, parsed)``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SIGNED_INT = r"^[+-]?[0-9]+\z"
_DOT_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def iso_date(text: Column) -> Column:
    """yyyy-MM-dd text of a real calendar date (outer spaces allowed)."""
    t = F.trim(text)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def int_text(text: Column) -> Column:
    """An optionally signed decimal integer that fits INT."""
    t = F.trim(text)
    return F.when(t.rlike(_SIGNED_INT), t.try_cast(T.IntegerType()))


def number_text(text: Column) -> Column:
    """A finite number written with '.' as the decimal mark, exponent allowed."""
    t = F.trim(text)
    d = t.try_cast(T.DoubleType())
    return F.when(t.rlike(_DOT_NUMBER) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def fits_int(c: Column) -> Column:
    """A BIGINT narrowed to INT, NULL when out of range."""
    return F.when(c.between(_INT_MIN, _INT_MAX), c.cast(T.IntegerType()))


def failed(raw: Column, parsed: Column) -> Column:
    """True when a non-NULL input did not convert."""
    return raw.isNotNull() & parsed.isNull()


def key_date(message_key: Column) -> Column:
    """The date in a message key's first 8 characters (ddMMyyyy), or NULL."""
    head = F.substring(message_key, 1, 8)
    return F.when(head.rlike(r"^[0-9]{8}\z"), F.try_to_date(head, "ddMMyyyy"))


# -- other plain spellings, for records that were rejected -------------------------------


def date_any_order(text: Column) -> Column:
    """``iso_date``, or dd/MM/yyyy text of a real calendar date."""
    t = F.trim(text)
    return F.coalesce(iso_date(text), F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(t, "dd/MM/yyyy")))


def whole_number_text(text: Column) -> Column:
    """``int_text``, also with a decimal point and zeros behind it ("45.0")."""
    t = F.trim(text)
    return F.coalesce(int_text(text), F.when(t.rlike(r"^[+-]?[0-9]+\.0+\z"), int_text(F.substring_index(t, ".", 1))))


def comma_number_text(text: Column) -> Column:
    """``number_text``, also with a decimal comma before one or two final digits ("1234,56")."""
    t = F.trim(text)
    return F.coalesce(number_text(text), F.when(t.rlike(r"^[^.,]*,[0-9]{1,2}\z"), number_text(F.replace(t, F.lit(","), F.lit(".")))))
