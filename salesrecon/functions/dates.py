"""Date parsing that accepts ISO dates only."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date(text: Column) -> Column:
    """Calendar date from text already stripped of outer white space.

    The first ten characters must be ``yyyy-MM-dd`` (four, two and two digits, a real day),
    so a date cell's ``2024-03-02 00:00:00`` and ``2024-03-02 09:30`` both read. Text of
    exactly eight digits reads as ``yyyyMMdd``. Anything else, including ``2024-3-2``,
    ``03/02/2024`` and ``2024-02-30``, gives NULL.
    """
    head = F.substring(text, 1, 10)
    iso = F.when(
        head.rlike(r"^\d{4}-\d{2}-\d{2}$") & (F.substring(head, 1, 4) != "0000"),
        F.try_to_date(head, "yyyy-MM-dd"),
    )
    compact = F.when(
        text.rlike(r"^\d{8}$") & (F.substring(text, 1, 4) != "0000"),
        F.try_to_date(text, "yyyyMMdd"),
    )
    return F.coalesce(iso, compact)


def month_label(d: Column) -> Column:
    """English ``MMM yyyy`` label of a date, such as ``Mar 2024``."""
    return F.date_format(d, "MMM yyyy")
