"""Quantity parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_PLAIN_NUMBER = r"^[+-]?(?=\.?\d)(\d*)(?:\.(\d*))?(?:[eE]([+-]?\d+))?$"
_INT_MIN, _INT_MAX = -2147483648, 2147483647


def plain_number(text: Column) -> Column:
    """The value of a plain decimal number, whole or not, to six decimals, else NULL."""
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("decimal(20,6)"))


def whole_number(text: Column) -> Column:
    """32-bit integer from stripped text such as ``2``, ``2.0``, ``-3`` or ``1e2``, else NULL.

    ``2.5``, ``lots``, ``nan``, ``2d``, ``1_000`` and values beyond 32 bits give NULL.

    Whether the number is whole is read off its digits, so a fraction too small for a double
    still counts: the last digit that is not 0 must not stand behind the decimal point once the
    exponent has moved it.
    """
    part = lambda k: F.regexp_extract(text, _PLAIN_NUMBER, k)
    digits = F.concat(part(1), part(2))
    leading = F.regexp_replace(digits, "0+$", "")
    exponent = F.when(part(3) == "", F.lit(0)).otherwise(part(3).try_cast("int")).cast("long")
    behind = F.length(part(2)) - exponent - (F.length(digits) - F.length(leading))
    value = F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))
    in_range = (value >= F.lit(_INT_MIN)) & (value <= F.lit(_INT_MAX))
    return F.when(in_range & ((leading == "") | (behind <= 0)), value.cast("int"))
